"""Read tables from a source directory and validate them against their declared schemas."""

from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.folder import Folder
from stocktide.session import run_concurrently
from stocktide.sources import exports
from stocktide.sources.conform import conform_to_schema
from stocktide.sources.crm_fields import CRM_FIELDS
from stocktide.sources.schemas import STOCK_MEASURES, TABLES, Schema, to_ddl
from stocktide.sources.sites import Site, load_sites

# Supported file formats, in order of preference, with their reader options.
FORMATS = {
    "parquet": {},
    "orc": {},
    "csv": {"header": "true", "enforceSchema": "false", **exports.CSV_DIALECT},
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
}
# Tables whose string values may contain line breaks. Their CSV files can't be split across tasks.
MULTI_LINE_TABLES = ("products", "po_lines", "crm_responses")
_TEXT_FORMATS = ("csv", "json")
_SAMPLED_JSON_LINES = 100


def _table_property(name: str) -> property:
    return property(lambda extract: extract.table(name))


class Extract:
    """A source directory that stores each table as ``<name>.<format>``, either a single file or a directory.

    Columns may use canonical or CRM names. Each JSON line is either one row or one CRM response with a
    ``records`` array. Text formats don't support pruning, so prefer Parquet or ORC for large extracts.
    Tables passed as keyword arguments override those in the directory.
    """

    sales_history = _table_property("sales_history")
    history_csv_lines = _table_property("history_csv_lines")
    products = _table_property("products")
    invoice_lines = _table_property("invoice_lines")
    invoice_line_changes = _table_property("invoice_line_changes")
    stock_updates = _table_property("stock_updates")
    ar_invoices = _table_property("ar_invoices")
    ap_invoices = _table_property("ap_invoices")
    po_lines = _table_property("po_lines")
    crm_responses = _table_property("crm_responses")

    def __init__(
        self, spark: SparkSession, folder: str, **overrides: DataFrame
    ) -> None:
        self.spark = spark
        self._replaced = overrides
        self._tables = dict(overrides)
        self._folder = str(folder).rstrip("/")
        self._stored = cache(self._load)

    def table(self, name: str) -> DataFrame:
        """Return a table, validated against its declared schema."""
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    @property
    def product_listings(self) -> DataFrame:
        """Product creation dates. Empty if the table is missing, since not every CRM exports it."""
        try:
            return self.table("product_listings")
        except FileNotFoundError:
            return self.spark.createDataFrame(
                [], to_ddl(TABLES["product_listings"])
            ).limit(0)

    @cached_property
    def sold_lines(self) -> DataFrame:
        """Invoice lines with ``cases_sold > 0``. Unlike filtering ``invoice_lines``, this allows predicate pushdown."""
        is_sold = F.col("cases_sold") > 0
        if (
            "invoice_lines" in self._replaced
            or self._format_of("invoice_lines") in _TEXT_FORMATS
        ):
            return self.invoice_lines.filter(is_sold)
        return self._read("invoice_lines", stored_filter=is_sold).filter(is_sold)

    def replacing(self, **tables: DataFrame) -> "Extract":
        """Return a copy of this extract with the given tables overridden."""
        return Extract(self.spark, self._folder, **{**self._replaced, **tables})

    def tables(self, *names: str) -> list[DataFrame]:
        """Load several tables concurrently, since file listing is slow for large tables."""
        return run_concurrently(
            self.spark, *(partial(self.table, name) for name in names)
        )

    def stream(self, name: str, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a file stream, including files that arrive later.

        CSV exports are streamed through ``exports.read_file_lines``, since lines can only be numbered in a batch.
        ``max_bytes_per_batch`` splits a backlog into several micro-batches.
        """
        # By default Spark skips files whose modification time is more than a week older than the newest file's.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        is_export = (name, self._format_of(name)) == ("history_csv_lines", "csv")
        entry = f"{name}.csv" if is_export else f"{name}.parquet"
        is_directory = entry in Folder(self.spark, self._folder).subfolder_names()
        # The file stream source accepts a single file only as a glob pattern.
        path = (
            f"{self._folder}/{entry}" if is_directory else f"{self._folder}/{{{entry}}}"
        )
        if is_export:
            return exports.read_file_lines(reader, path)
        if not is_directory or Folder(self.spark, path).last_name("[^_.]*"):
            conform_to_schema(self.spark.read.parquet(path), TABLES[name], name)
        return conform_to_schema(
            reader.schema(to_ddl(TABLES[name])).parquet(path), TABLES[name], name
        )

    def sites(self) -> list[Site]:
        """Return the managed sites in display order."""
        return load_sites(self.table("warehouses"))

    def _read(self, name: str, stored_filter: Column | None = None) -> DataFrame:
        file_format = self._format_of(name)
        path = f"{self._folder}/{name}.{file_format}"
        if (name, file_format) == ("sales_history", "csv"):
            return exports.read_export_files(self.spark, path)
        if (name, file_format) == ("history_csv_lines", "csv"):
            return exports.numbered(exports.read_file_lines(self.spark.read, path))
        df = self._stored(name, path, file_format)
        from_text = file_format in _TEXT_FORMATS
        return conform_to_schema(
            df,
            _get_expected_schema(name, df),
            name,
            from_text=from_text,
            stored_filter=stored_filter,
        )

    def _load(self, name: str, path: str, file_format: str) -> DataFrame:
        reader = self.spark.read.options(**FORMATS[file_format])
        if file_format == "csv":
            reader = reader.option("multiLine", name in MULTI_LINE_TABLES)
        if file_format == "json" and (schema := self._json_schema(name, path)):
            reader = reader.schema(schema)
        return _rename_source_columns(name, reader.load(path, file_format))

    def _json_schema(self, name: str, path: str) -> StructType | None:
        """Infer the schema from the first lines. If they lack a declared column, return None so Spark scans all lines.

        Always returns None for ``products``, where any line may introduce columns for a new site.
        """
        lines = (
            self.spark.read.text(path)
            .filter(F.trim("value") != "")
            .limit(_SAMPLED_JSON_LINES)
            .collect()
        )
        sample = F.lit(f"[{','.join(['{}', *(line.value for line in lines)])}]")
        parsed = F.from_json(sample, F.schema_of_json(sample, FORMATS["json"]))
        inferred_schema = (
            self.spark.range(0).select(parsed).schema[0].dataType.elementType
        )
        if name == "products" or not isinstance(inferred_schema, StructType):
            return None
        sampled_columns = _rename_source_columns(
            name, self.spark.range(0).select(F.inline(parsed))
        ).columns
        return inferred_schema if set(sampled_columns) >= set(TABLES[name]) else None

    def _format_of(self, name: str) -> str:
        entries = Folder(self.spark, self._folder).names(f"{name}.*")
        for file_format in FORMATS:
            if f"{name}.{file_format}" in entries:
                return file_format
        raise FileNotFoundError(
            f"{self._folder} has no table {name} as any of {', '.join(FORMATS)}"
        )


def _rename_source_columns(name: str, source_df: DataFrame) -> DataFrame:
    is_crm_response = (
        dict(source_df.dtypes).get("records", "").startswith("array<struct")
    )
    df = source_df.select(F.inline("records")) if is_crm_response else source_df
    return df.withColumnsRenamed(dict(CRM_FIELDS.get(name, {})))


def _get_expected_schema(name: str, source_df: DataFrame) -> Schema:
    if name != "products":
        return TABLES[name]
    # Allow schema evolution: each new site adds its own set of stock columns.
    suffixes = tuple(f"_{measure}" for measure in STOCK_MEASURES)
    return {
        **TABLES[name],
        **{
            column: "double"
            for column in source_df.columns
            if column.endswith(suffixes)
        },
    }
