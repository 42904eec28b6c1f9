"""End-to-end batch jobs, one module per business domain.

Each module offers pure transformations (DataFrame in, DataFrame out) and
``run_*`` jobs that read the raw tables from a folder, write what the job
stores, and return the result as a DataFrame.
"""
