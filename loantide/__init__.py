"""Change-data-capture analytics for micro-loans, on Spark.

``functions``  column expressions for money, time and JSON
``operators``  generic, skew-resistant DataFrame operators
``sources``    readers with explicit schemas, and tables with atomic writes
``plans``      business logic as DataFrame transformations
``jobs``       batch jobs that run the plans against a warehouse directory
``streaming``  streaming jobs
``ml``         models trained on the feature mart
``queries``    predefined queries over a directory of tables
"""

__version__ = "0.2.0"
