"""Starcast provides Spark jobs that predict a user's star rating for a business.

The packages are layered in this order:

``functions``  column expressions
``sources``    file and table I/O
``operators``  DataFrame-to-DataFrame transformations
``models``     predictors that require training
``jobs``       batch jobs with input and output paths
``streaming``  streaming jobs
``plans``      named queries over a directory of tables
"""

__version__ = "0.1.0"
