"""Loading queries over a folder whose ``csv_lines`` table holds delivered files line by line.

The queries never modify the folder. The loaders themselves are in ``pipeline``.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbstone import schema
from kerbstone.loading import preview, upsert
from kerbstone.operators.frames import repartition_if_needed
from kerbstone.sources.scratch import ScratchSpace
from kerbstone.sources.warehouse import Warehouse


def _read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.open(spark, folder).read(schema.CSV_LINES)


def upsert_drivers_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered drivers into the stored ones; return each row with its change type."""
    branch = Warehouse.open(spark, folder).branch()
    return upsert.upsert_from_files(
        branch, branch.read(schema.CSV_LINES), schema.DRIVERS
    )
