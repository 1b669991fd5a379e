"""Stage jobs and the end-to-end batch job, built from the operators."""
