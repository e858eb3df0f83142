"""Build a streaming job's output by replaying a stored input table in micro-batches."""

from __future__ import annotations

import math
import re
from urllib.parse import unquote

from annals.runtime.scratch import new_scratch_path
from annals.sources.inputs import input_path, read_input
from annals.streaming.job import StreamJob

# Small row groups let Spark split a single-file batch across several tasks.
_ROW_GROUP_BYTES = 4 * 2**20


def replay(job: StreamJob, data_dir: str, num_batches: int = 3) -> None:
    """Stream the entire source table through the job in about ``num_batches`` batches.

    The first run processes a single file to fail fast. The second resumes from the checkpoint and
    processes the rest.
    """
    landing_dir, files = _prepare_source_files(job, data_dir, num_batches)
    first_file = unquote(min(files).rpartition("/")[2])
    job.catch_up(
        job.read_files(landing_dir, pathGlobFilter=re.sub(r"(\W)", r"\\\1", first_file))
    )
    files_per_batch = max(1, math.ceil((len(files) - 1) / max(1, num_batches - 1)))
    job.catch_up(job.read_files(landing_dir, maxFilesPerTrigger=files_per_batch))


def _prepare_source_files(
    job: StreamJob, data_dir: str, num_files: int
) -> tuple[str, list[str]]:
    """Return a directory with the source table split into enough files, and the file paths.

    A table that already has enough files is streamed in place. Otherwise a split copy is written.
    """
    source_df = read_input(job.spark, data_dir, job.source).select(*job.columns)
    if len(files := source_df.inputFiles()) >= max(2, num_files):
        return input_path(data_dir, job.source), files
    landing_dir = new_scratch_path(job.spark, "landing")
    writer = source_df.write.option(
        "maxRecordsPerFile", math.ceil(source_df.count() / num_files)
    )
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(landing_dir)
    return (
        landing_dir,
        job.spark.read.schema(source_df.schema).parquet(landing_dir).inputFiles(),
    )
