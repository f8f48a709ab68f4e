"""pacewise: GPS sports-activity analytics on Spark.

Recordings (GPX files, decoded FIT messages) become track-point and
activity tables; distance, pace, speed, climb and heart-rate metrics are
derived per recording; hourly weather is attached; weekly and monthly KPIs,
training load, personal records and report tables are rolled up.

Everything is a DataFrame -> DataFrame or Column -> Column function so that
Catalyst plans the whole job, and every operator works for many athletes
and recordings at once.
"""

__version__ = "0.1.0"
