"""campus_lake: a Spark-native records lake for university data.

Raw snapshots of relational, document and REST sources are cleaned into typed, deduplicated silver tables,
then aggregated into data marts and reports. Every transformation is a DataFrame function; jobs in
`campus_lake.jobs` add the reading and writing around them.
"""

__version__ = "0.1.0"
