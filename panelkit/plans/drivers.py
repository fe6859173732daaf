"""What drives an entity's emissions: people, income, energy use or the carbon in that energy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import sql_fragments as sqlf
from panelkit.plans.emission_panel import country_panel_rows
from panelkit.sources.io import read_table

FIGURES = {
    "total": "Annual_CO2_emissions",
    "per_person": "Per_capita_CO2_emissions",
    "per_income": "CO2_per_GDP_kg_per_PPP",
    "per_energy": "CO2_per_unit_energy_kgCO2_per_kilowatt_hour",
}


def split_change(emissions: DataFrame) -> DataFrame:
    """Split each entity's change in emissions between its first and last complete year into four parts.

    Emissions are the product of population, income per person, energy per
    income and carbon per energy. A logarithmic mean of the two years' totals
    weighs the growth of each factor, so the parts add up to the change
    exactly. A year counts if all four figures are above zero; repeated rows of
    a year are averaged. Entities with a single such year have no row.
    """
    complete = country_panel_rows(emissions)
    for column in FIGURES.values():
        complete = complete.filter(F.col(column) > 0)
    yearly = complete.groupBy("Entity", "Year").agg(*[F.avg(column).alias(name) for name, column in FIGURES.items()])
    ends = yearly.groupBy("Entity").agg(
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"),
        *[pick(name, "Year").alias(f"{end}_{name}") for name in FIGURES for end, pick in (("first", F.min_by), ("last", F.max_by))])

    def growth(name: str) -> Column:
        return F.log(F.col(f"last_{name}") / F.col(f"first_{name}"))

    change = F.col("last_total") - F.col("first_total")
    weight = F.when(change == 0, F.col("first_total")).otherwise(change / growth("total"))
    return ends.filter(F.col("first_year") < F.col("last_year")).select(
        "Entity", "first_year", "last_year", change.alias("change"),
        (weight * (growth("total") - growth("per_person"))).alias("population"),
        (weight * (growth("per_person") - growth("per_income"))).alias("income"),
        (weight * (growth("per_income") - growth("per_energy"))).alias("energy_intensity"),
        (weight * growth("per_energy")).alias("carbon_intensity"))


def emission_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's change in emissions, split by population, income, energy intensity and carbon intensity."""
    return split_change(read_table(spark, root, "emissions"))


EMISSION_DRIVERS_SQL = f"""
WITH y AS (
    SELECT Entity, Year, avg(Annual_CO2_emissions) AS c, avg(Per_capita_CO2_emissions) AS p,
           avg(CO2_per_GDP_kg_per_PPP) AS g, avg(CO2_per_unit_energy_kgCO2_per_kilowatt_hour) AS e
    FROM emissions
    WHERE {sqlf.COUNTRY_ROWS} AND Year IS NOT NULL AND Annual_CO2_emissions > 0 AND Per_capita_CO2_emissions > 0
      AND CO2_per_GDP_kg_per_PPP > 0 AND CO2_per_unit_energy_kgCO2_per_kilowatt_hour > 0
    GROUP BY 1, 2
), ends AS (SELECT Entity, min(Year) AS first_year, max(Year) AS last_year FROM y GROUP BY 1),
w AS (
    SELECT t.*, a.c AS c0, a.p AS p0, a.g AS g0, a.e AS e0, b.c AS c1, b.p AS p1, b.g AS g1, b.e AS e1,
           CASE WHEN a.c = b.c THEN a.c ELSE (b.c - a.c) / ln(b.c / a.c) END AS weight
    FROM ends t JOIN y a ON a.Entity = t.Entity AND a.Year = first_year JOIN y b ON b.Entity = t.Entity AND b.Year = last_year
    WHERE first_year < last_year
)
SELECT Entity, first_year, last_year, c1 - c0 AS change,
       weight * ln((c1 / p1) / (c0 / p0)) AS population, weight * ln((p1 / g1) / (p0 / g0)) AS income,
       weight * ln((g1 / e1) / (g0 / e0)) AS energy_intensity, weight * ln(e1 / e0) AS carbon_intensity
FROM w
"""
