"""Declared schemas of the landed climate inputs.

Reading with a declared schema skips inference passes and makes a file with a
drifted type fail loudly instead of silently changing the result.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 44 annual measures of the emissions panel, in stored order.
EMISSION_MEASURES = [
    "Annual_CO2_emissions",
    "CO2_emissions_from_coal",
    "CO2_emissions_from_oil",
    "CO2_emissions_from_gas",
    "CO2_emissions_from_cement",
    "CO2_emissions_from_flaring",
    "CO2_emissions_from_other_industry",
    "CO2_emissions_from_bunkers",
    "Annual_CO2_growth_pct",
    "Annual_CO2_growth_abs",
    "Annual_consumption_based_CO2_emissions",
    "CO2_emissions_embedded_in_trade",
    "Share_of_CO2_emissions_embedded_in_trade",
    "Per_capita_CO2_emissions",
    "Coal_emissions_per_capita",
    "Oil_emissions_per_capita",
    "Gas_emissions_per_capita",
    "Flaring_emissions_per_capita",
    "Cement_emissions_per_capita",
    "Other_emissions_per_capita",
    "Per_capita_consumption_based_CO2_emissions",
    "Emissions_embedded_in_trade_per_capita",
    "Share_of_global_CO2_emissions",
    "Share_of_global_coal_emissions",
    "Share_of_global_oil_emissions",
    "Share_of_global_gas_emissions",
    "Share_of_global_flaring_emissions",
    "Share_of_global_cement_emissions",
    "Cumulative_CO2_emissions",
    "Cumulative_coal_emissions",
    "Cumulative_oil_emissions",
    "Cumulative_gas_emissions",
    "Cumulative_flaring_emissions",
    "Cumulative_cement_emissions",
    "Cumulative_other_industry_emissions",
    "Share_of_global_cumulative_CO2_emissions",
    "CO2_per_GDP_kg_per_PPP",
    "Consumption_based_CO2_per_GDP_kg_per_PPP",
    "CO2_per_unit_energy_kgCO2_per_kilowatt_hour",
    "Share_of_global_cumulative_coal_emissions",
    "Share_of_global_cumulative_oil_emissions",
    "Share_of_global_cumulative_gas_emissions",
    "Share_of_global_cumulative_flaring_emissions",
    "Share_of_global_cumulative_cement_emissions",
]

EMISSIONS = StructType(
    [StructField("Entity", StringType()), StructField("Year", IntegerType())]
    + [StructField(m, DoubleType()) for m in EMISSION_MEASURES]
)

COUNTRY_TEMPERATURES = StructType(
    [
        StructField("Date", StringType()),
        StructField("AverageTemperature", StringType()),
        StructField("AverageTemperatureUncertainty", StringType()),
        StructField("Country", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

GLOBAL_TEMPERATURES = StructType(
    [StructField("Date", TimestampNTZType())]
    + [
        StructField(name, DoubleType())
        for name in (
            "LandAverageTemperature",
            "LandAverageTemperatureUncertainty",
            "LandMaxTemperature",
            "LandMaxTemperatureUncertainty",
            "LandMinTemperature",
            "LandMinTemperatureUncertainty",
            "LandAndOceanAverageTemperature",
            "LandAndOceanAverageTemperatureUncertainty",
        )
    ]
)

EMISSION_REVISIONS = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("Entity", StringType()),
        StructField("Year", IntegerType()),
        StructField("Annual_CO2_emissions", DoubleType()),
        StructField("Per_capita_CO2_emissions", DoubleType()),
        StructField("Share_of_global_CO2_emissions", DoubleType()),
        StructField("op", StringType()),
        StructField("published_at", TimestampNTZType()),
    ]
)

# Readings with the time at which their file landed.
READING_ARRIVALS = StructType(
    [
        StructField("landed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("Country", StringType()),
        StructField("Date", StringType()),
        StructField("AverageTemperature", StringType()),
    ]
)

SCHEMAS = {
    "reading_arrivals": READING_ARRIVALS,
    "emissions": EMISSIONS,
    "country_temperatures": COUNTRY_TEMPERATURES,
    "global_temperatures": GLOBAL_TEMPERATURES,
    "emission_revisions": EMISSION_REVISIONS,
}
