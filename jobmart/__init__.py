"""jobmart: a Spark-native job-posting lake.

Raw API pages land in bronze, are typed and classified into silver, and are
summarised into gold marts, dashboard reports, a keyed serving table and a
term index. Every transformation is a DataFrame -> DataFrame function built
from Spark's own expressions, so batch jobs and Structured Streaming share the
same code.
"""

__version__ = "0.1.0"
