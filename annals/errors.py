"""Custom exceptions raised by jobs."""


class IntegrityError(ValueError):
    """Data violated an integrity constraint. The target table is left unchanged."""


class ConvergenceError(ArithmeticError):
    """A fit did not converge within its iteration limit, so its result is unreliable."""
