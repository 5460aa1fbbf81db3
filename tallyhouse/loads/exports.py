"""File exports for downstream tools, replaced atomically so that readers never see a partial export."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.sources.delimited import read_delimited, write_delimited
from tallyhouse.sources.versions import VersionedFolder


def export(folder: VersionedFolder, df: DataFrame, file_format: str) -> str:
    """Replace the export in ``folder`` with ``df`` as 'csv' or 'tsv', and return the output path."""
    staging_dir = folder.new_folder()
    write_delimited(df, folder.location(staging_dir), file_format)
    folder.publish(
        [staging_dir], {"file_format": file_format, "schema": df.schema.jsonValue()}
    )
    return folder.location(staging_dir)


def read_export(folder: VersionedFolder) -> DataFrame:
    """Read the current export using the schema it was written with."""
    schema = StructType.fromJson(folder.properties["schema"])
    file_format = folder.properties["file_format"]
    return read_delimited(
        folder.spark, folder.location(*folder.version.paths), schema, file_format
    )
