"""crystalsieve: screen large corpora of machine-generated crystal structures on Spark.

The library reads CIF and extended-XYZ files into typed DataFrames, derives
geometry and composition with built-in column expressions, scores structures
with linear moment models and keeps every failure as a row that can be
classified, summarised and compared between generation runs.
"""

__version__ = "0.1.0"
