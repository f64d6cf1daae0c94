"""Local mirror of one CRM object type, updated incrementally from CRM responses with changed records."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.sinks import Table, materialize
from stocktide.skew import lookup
from stocktide.sources import crm
from stocktide.stores.records import RecordTable

_VERSION_SCHEMA = {
    "modified_at": "timestamp_ntz",
    "response_id": "bigint",
    "record_no": "int",
}


class CrmMirror:
    """Stores the current ``records`` of one object type and a ``quarantine`` of invalid payloads and records."""

    def __init__(
        self, spark: SparkSession, base_path: str, kind: crm.CrmObject
    ) -> None:
        self._kind = kind
        self.records = RecordTable(
            spark, f"{base_path}/records", [kind.id_column], crm.RECORD_VERSION_COLUMNS
        )
        self.quarantine = Table(spark, f"{base_path}/quarantine")

    def start_from(self, extract: DataFrame) -> None:
        """Load a full extract with all its columns, replacing any previous one. CRM responses take precedence."""
        null_version_cols = {
            name: F.lit(None).cast(data_type)
            for name, data_type in _VERSION_SCHEMA.items()
        }
        self.records.start_from(
            extract.withColumns(null_version_cols),
            lambda changes: self._completed(changes, extract),
        )

    def receive(self, responses: DataFrame) -> DataFrame:
        """Parse responses, quarantine invalid records idempotently, and return the valid record versions."""
        parsed = materialize(
            crm.clear_valid_raw_payloads(
                crm.validate_merge_fields(
                    crm.explode_records(responses, self._kind), self._kind
                )
            )
        )
        rejected = crm.get_rejected_records(parsed)
        if self.quarantine.exists():
            rejected = lookup(
                rejected,
                self.quarantine.read(),
                ["response_id", "record_no"],
                "anti",
                nulls_match=True,
            )
        self.quarantine.append(rejected)
        self.quarantine.compact()
        return crm.records(parsed)

    def upsert(
        self,
        versions: DataFrame,
        existing: DataFrame | None = None,
        *,
        wide: bool = False,
        **metadata: Any,
    ) -> None:
        """Upsert the fields that CRM responses provide. Other columns are preserved, or null for new records.

        Pass the ``existing`` versions of these records, if already loaded, to avoid a second lookup. See
        ``RecordTable`` for ``wide``.
        """
        existing = self.records.read_some(versions) if existing is None else existing
        self.records.upsert(
            self._completed(self.records.newest(versions), existing),
            wide=wide,
            **metadata,
        )

    def compared_with(self, extract: DataFrame) -> DataFrame:
        """Return the current records with an ``outcome`` relative to ``extract``: inserted, updated or unchanged."""
        fields = F.struct(*self._kind.columns)
        outcome = (
            F.when(F.isnull("extracted"), "inserted")
            .when(fields.eqNullSafe(F.col("extracted")), "unchanged")
            .otherwise("updated")
        )
        return (
            self.records.read()
            .join(
                extract.select(self._kind.id_column, fields.alias("extracted")),
                self._kind.id_column,
                "left",
            )
            .withColumn("outcome", outcome)
            .drop("extracted")
        )

    def _completed(self, versions: DataFrame, records: DataFrame) -> DataFrame:
        """Take the CRM response columns from ``versions`` and left-join all other columns from ``records``."""
        join_key = self._kind.id_column
        response_cols = (*self._kind.columns, *crm.RECORD_VERSION_COLUMNS)
        return versions.select(join_key, *response_cols).join(
            records.drop(*response_cols), join_key, "left"
        )
