"""Sites that hold stock. They are configuration, so they are inlined in query plans as literals, not joined."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each site has its own columns in the product record, so exceeding this limit indicates the wrong input table.
MAX_SITES = 1000


@dataclass(frozen=True)
class Site:
    """The scope of a stock report: one warehouse, or the whole company if ``warehouse`` is None."""

    label: str
    warehouse: str | None
    receives_drops: bool
    wh_no: int = -1

    @property
    def is_company(self) -> bool:
        return self.warehouse is None


COMPANY = Site(label="Global", warehouse=None, receives_drops=True)


def load_sites(warehouses: DataFrame) -> list[Site]:
    """Collect the ``warehouses`` table into a list of sites, in display order."""
    rows = warehouses.orderBy("wh_no", "warehouse").limit(MAX_SITES + 1).collect()
    if len(rows) > MAX_SITES:
        raise ValueError(f"warehouses lists more than {MAX_SITES} sites")
    return [
        Site(row.label, row.warehouse, row.receives_drops, row.wh_no) for row in rows
    ]


def matches_any_site(sites: Sequence[Site]) -> Column:
    """Check whether a row's ``warehouse`` matches any of ``sites``. The company-wide site matches every row."""
    if any(site.is_company for site in sites):
        return F.lit(True)
    return F.col("warehouse").isin([site.warehouse for site in sites])


def build_site_array(
    sites: Sequence[Site], build_element: Callable[[Site], Column]
) -> Column:
    """Build an array with one element per site, or a typed empty array if there are no sites."""
    if not sites:
        return F.slice(F.array(build_element(COMPANY)), 1, 0)
    return F.array(*map(build_element, sites))


def explode_by_report(df: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Explode each row into one row per site matching its ``warehouse``, with the site label in ``report``."""
    labels = build_site_array(
        sites, lambda site: F.when(matches_any_site([site]), site.label)
    )
    return (
        df.filter(matches_any_site(sites))
        .withColumn("report", F.explode(labels))
        .filter(F.col("report").isNotNull())
    )
