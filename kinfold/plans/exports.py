"""File exports of golden records for downstream consumers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kinfold.sources.files import read_files, write_files
from kinfold.sources.lake import Lake


@dataclass(frozen=True)
class ExportSpec:
    """A consumer's export settings: file format, partition columns and fields (all by default)."""

    consumer: str
    file_type: str = "parquet"
    partition_by: Sequence[str] = ()
    fields: Sequence[str] | None = None


def export_view(
    lake: Lake, entity: str, view: DataFrame, exports: Sequence[ExportSpec]
) -> dict[str, DataFrame]:
    """Replace each consumer's export of the consumer view, and read each one back.

    Each export is published as a new snapshot of `exports/<entity>/<consumer>`, so a consumer
    still reading the previous snapshot is unaffected.
    """

    def publish_export(export: ExportSpec) -> DataFrame:
        df = (
            view
            if export.fields is None
            else view.select(f"{entity}_id", *export.fields)
        )
        snapshot_dir = lake.publish_files(
            f"exports/{entity}/{export.consumer}",
            lambda path: write_files(
                df, path, export.file_type, partition_by=export.partition_by
            ),
        )
        return read_files(lake.spark, snapshot_dir, export.file_type, df.schema).select(
            *df.columns
        )

    exports_by_consumer = {
        export.consumer: publish_export(export) for export in exports
    }
    formats = {export.file_type for export in exports}
    lake.record(f"exports/{entity}", "distribute", {"export_formats": len(formats)})
    return exports_by_consumer
