"""DataFrame-to-DataFrame operators of the exposure pipeline and its reports."""
