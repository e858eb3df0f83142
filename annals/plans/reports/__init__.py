"""Jobs that publish reports for several subject areas together."""
