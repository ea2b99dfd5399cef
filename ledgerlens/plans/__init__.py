"""Report plans: branches, reports, jobs and analyses built from the operators."""
