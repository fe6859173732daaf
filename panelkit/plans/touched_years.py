"""Keep the published outputs current month by month, rewriting only the years that change.

Each dataset lies in folders by build and year. A log names, for every dataset
and year, the builds that wrote it; the latest one counts. A build is one
calendar month of corrections. It works out which years the month's corrections
can reach, builds only those from the panel's rows around them, compares them
with what is published, and writes the years that differ. The new log makes them
visible all at once, so readers always see complete datasets, and a build that
stopped is done again from its start. Files of other years stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.revisions import DELETE, UPSERT
from panelkit.plans import climate
from panelkit.plans.republish import changed_rows, corrected_rows
from panelkit.plans.revisions import winning_revisions
from panelkit.session import fresh_work_dir
from panelkit.sources import versioned
from panelkit.sources.io import read_table, write_dataset

#: The build that publishes the panel before any correction; a month's number is 12 * year + month - 1.
FIRST_BUILD = 0
LOG = "dataset string, Year int, build int, rows long"

#: Dataset -> how many years away a corrected value can reach, and how it is built from country rows and the temperatures by country and by year.
DATASETS: dict[str, tuple[int, Callable[[DataFrame, DataFrame, DataFrame], DataFrame]]] = {
    "GlobalEmissionsVsTemperatures": (0, lambda countries, by_country, by_year: climate.join_global(climate.total_by_year(countries), by_year)),
    "CountryEmissionsVsTemperatures": (0, lambda countries, by_country, by_year: climate.join_country(countries, by_country)),
    "EuropeBigThreeEmissions": (0, lambda countries, by_country, by_year: climate.big_three_table(countries)),
    "OceaniaEmissionsEdited": (3, lambda countries, by_country, by_year: climate.leap_year_corrected(countries)),  # leap years borrow
}


def build_number(time: str) -> Column:
    return 12 * F.year(time) + F.month(time) - 1


def published(spark: SparkSession, root: str, name: str, years: Collection[int] | None = None) -> DataFrame:
    """A dataset, or some of its years, as the latest complete build left it. No other folder is listed or read."""
    log = versioned.read_current(spark, f"{root}/log", LOG).where(F.col("dataset") == name)
    latest = log.groupBy("Year").agg(F.max_by(F.struct("build", "rows"), "build").alias("last")).select("Year", "last.*").where("rows > 0")
    folder = lambda year: "__HIVE_DEFAULT_PARTITION__" if year is None else year
    paths = [f"{root}/{name}/build={row.build}/Year={folder(row.Year)}" for row in latest.collect() if years is None or row.Year in years]
    columns = spark.read.parquet(f"{root}/{name}-columns").schema
    if not paths:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).option("basePath", f"{root}/{name}").parquet(*paths).select(columns.fieldNames())


def write_years(rows: DataFrame, root: str, name: str, build: int) -> None:
    write_dataset(rows.repartition("Year"), f"{root}/{name}/build={build}", partition_by=["Year"])


def start(spark: SparkSession, landed_root: str, root: str) -> None:
    """Publish all datasets from the uncorrected panel, and keep the annual temperatures that later builds reuse."""
    by_country, by_year = f"{root}/temperatures-by-country", f"{root}/temperatures-by-year"
    write_dataset(climate.yearly_country_temperatures(read_table(spark, landed_root, "country_temperatures")), by_country)
    write_dataset(climate.yearly_global_temperatures(read_table(spark, landed_root, "global_temperatures")), by_year)
    countries = climate.select_country_emissions(read_table(spark, landed_root, "emissions"))

    def publish(name: str) -> DataFrame:
        rows = DATASETS[name][1](countries, spark.read.parquet(by_country), spark.read.parquet(by_year))
        write_dataset(rows.limit(0), f"{root}/{name}-columns")
        write_years(rows, root, name, FIRST_BUILD)
        written = spark.read.parquet(f"{root}/{name}/build={FIRST_BUILD}")
        return written.groupBy("Year").agg(F.count("*").alias("rows")).select(F.lit(name).alias("dataset"), "Year", F.lit(FIRST_BUILD).alias("build"), "rows")

    with ThreadPoolExecutor(len(DATASETS)) as pool:
        log = reduce(DataFrame.unionByName, pool.map(publish, DATASETS))
    versioned.write_version(log.coalesce(1), f"{root}/log", FIRST_BUILD)


def apply_month(spark: SparkSession, landed_root: str, revisions: DataFrame, root: str, month: int) -> None:
    """Bring the datasets up to date with the corrections published up to the end of ``month``."""
    known = revisions.where((build_number("published_at") <= month) & F.col("op").isin(UPSERT, DELETE))
    touched = [r[0] for r in known.where((build_number("published_at") == month) & F.col("Year").isNotNull()).select("Year").distinct().collect()]
    emissions, winners = read_table(spark, landed_root, "emissions"), winning_revisions(known)
    by_country, by_year = (spark.read.parquet(f"{root}/temperatures-by-{of}") for of in ("country", "year"))
    around = lambda years, reach: sorted({year + i for year in years for i in range(-reach, reach + 1)})

    def update(name: str) -> DataFrame:
        reach, build = DATASETS[name]
        years = around(touched, reach)
        near = F.col("Year").isin(around(years, reach))
        panel = climate.select_country_emissions(corrected_rows(emissions.where(near), winners.where(near)))
        staged = f"{fresh_work_dir(spark, 'touched-years')}/{name}"
        write_dataset(build(panel, by_country, by_year).where(F.col("Year").isin(years)), staged)
        new = spark.read.parquet(staged)
        changed = [r[0] for r in changed_rows(published(spark, root, name, years), new).select("Year").collect()]
        if changed:
            write_years(new.where(F.col("Year").isin(changed)), root, name, month)
        counts = new.groupBy("Year").agg(F.count("*").alias("rows"))
        differing = spark.createDataFrame([(name, year, month) for year in changed], "dataset string, Year int, build int")
        return differing.join(counts, "Year", "left").select("dataset", "Year", "build", F.coalesce("rows", F.lit(0)).alias("rows"))

    with ThreadPoolExecutor(len(DATASETS)) as pool:
        changes = list(pool.map(update, DATASETS))
    log = versioned.read_current(spark, f"{root}/log", LOG)
    versioned.write_version(reduce(DataFrame.unionByName, changes, log).coalesce(1), f"{root}/log", month)


def keep_current(spark: SparkSession, landed_root: str, revisions: DataFrame, root: str) -> None:
    """Apply all months of corrections that the datasets under ``root`` do not have yet, in order.

    The months done so far are known from the log, so a job that stopped goes on
    where it ended. Corrections of a month must be complete when it is applied.
    """
    done = versioned.current_version(spark, f"{root}/log")
    if done is None:
        start(spark, landed_root, root)
        done = FIRST_BUILD
    months = revisions.select(build_number("published_at").alias("month")).where(F.col("month") > done).distinct()
    for row in months.orderBy("month").collect():
        apply_month(spark, landed_root, revisions, root, row["month"])


def changed_years(spark: SparkSession, root: str) -> DataFrame:
    """Every year that a month of corrections changed: month, dataset, Year, rows (that the dataset then has for the year)."""
    log = versioned.read_current(spark, f"{root}/log", LOG).where(F.col("build") > FIRST_BUILD)
    month = F.make_date(F.floor(F.col("build") / 12).cast("int"), F.col("build") % 12 + 1, F.lit(1))
    return log.select(month.alias("month"), "dataset", "Year", "rows")


def refresh_touched_years(spark: SparkSession, root: str) -> DataFrame:
    """Publish the outputs, apply the corrections month by month, and report the years that changed."""
    out = fresh_work_dir(spark, "touched-years")
    keep_current(spark, root, read_table(spark, root, "emission_revisions"), out)
    return changed_years(spark, out)
