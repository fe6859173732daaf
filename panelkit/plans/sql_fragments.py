"""DuckDB SQL fragments that state the cleaning rules in plain SQL.

The query modules use them to write reference SQL that tests run over the
same Parquet tables, registered as views under their table names.
"""

from panelkit.functions.text import MARKER

# Cleaned label: trim spaces, lower-case, capitalise each space-separated word.
CLEAN_COUNTRY = (
    "array_to_string(list_transform(string_split(lower(trim(Country, ' ')), ' '), "
    "lambda w: upper(w[1]) || w[2:]), ' ')"
)

# Month of the reading: month-day-year text, else NULL.
PARSED_MONTH = (
    "CASE WHEN regexp_full_match(Date, '\\d{1,2}-\\d{1,2}-\\d{4}') "
    "THEN CAST(try_strptime(Date, '%m-%d-%Y') AS DATE) END"
)

# Reading: marker removed, then a plain decimal as a 32-bit float, else NULL.
PARSED_READING = (
    "TRY_CAST(NULLIF(regexp_extract(replace(AverageTemperature, '" + MARKER + "', ''), "
    "'^\\s*([+-]?(?:\\d+(?:\\.\\d*)?|\\.\\d+))\\s*$', 1), '') AS FLOAT)"
)

PARSED_UNCERTAINTY = (
    "TRY_CAST(NULLIF(regexp_extract(AverageTemperatureUncertainty, "
    "'^\\s*([+-]?(?:\\d+(?:\\.\\d*)?|\\.\\d+))\\s*$', 1), '') AS FLOAT)"
)

# Typed readings: one row per raw reading, with cleaned fields beside raw ones.
READINGS_CTE = f"""readings AS (
    SELECT *,
           {PARSED_MONTH} AS month_date,
           {CLEAN_COUNTRY} AS clean_country,
           {PARSED_READING} AS reading,
           {PARSED_UNCERTAINTY} AS unc
    FROM country_temperatures
)"""

# Annual means per (year, cleaned country) in double precision, NULLs dropped.
ANNUAL_MEANS_CTE = f"""{READINGS_CTE},
annual AS (
    SELECT year(month_date) AS year, clean_country AS country, avg(CAST(reading AS DOUBLE)) AS mean
    FROM readings
    GROUP BY 1, 2
    HAVING year(month_date) IS NOT NULL AND avg(reading) IS NOT NULL
)"""

# Country rows of the emissions panel: everything but the World total.
COUNTRY_ROWS = "Entity IS NOT NULL AND Entity <> 'World'"

# One row per (Entity, Year) of the panel, the largest annual value standing for a repeated key.
PANEL_CTE = f"""panel AS (
    SELECT Entity, Year, max(Annual_CO2_emissions) AS value
    FROM emissions
    WHERE {COUNTRY_ROWS} AND Year IS NOT NULL
    GROUP BY Entity, Year
)"""
