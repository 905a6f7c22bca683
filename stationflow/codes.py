"""Standard code lookup tables for daily station archives, used as a store's defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.sources.literals import create_literal_df
from stationflow.tables import ELEMENT_CODES, FLAG_CODES

# Element codes and descriptions, as published with the archives.
ELEMENT_DESCRIPTIONS = {
    "PRCP": "Precipitation (tenths of mm)",
    "SNOW": "Snowfall (mm)",
    "SNWD": "Snow depth (mm)",
    "TMAX": "Maximum temperature (tenths of degrees C)",
    "TMIN": "Minimum temperature (tenths of degrees C)",
}

# Measurement, quality and source flags and descriptions, as published with the archives.
FLAG_DESCRIPTIONS = {
    "mflag": {
        "B": "precipitation total formed from two 12-hour totals",
        "D": "precipitation total formed from four six-hour totals",
        "H": "represents highest or lowest hourly temperature (TMAX or TMIN) or the average of hourly values (TAVG)",
        "K": "converted from knots",
        "L": "temperature appears to be lagged with respect to reported hour of observation",
        "O": "converted from oktas",
        "P": 'identified as "missing presumed zero" in DSI 3200 and 3206',
        "T": "trace of precipitation, snowfall, or snow depth",
        "W": "converted from 16-point WBAN code (for wind direction)",
    },
    "qflag": {
        "D": "failed duplicate check",
        "G": "failed gap check",
        "I": "failed internal consistency check",
        "K": "failed streak/frequent-value check",
        "L": "failed check on length of multiday period",
        "M": "failed megaconsistency check",
        "N": "failed naught check",
        "O": "failed climatological outlier check",
        "R": "failed lagged range check",
        "S": "failed spatial consistency check",
        "T": "failed temporal consistency check",
        "W": "temperature too warm for snow",
        "X": "failed bounds check",
        "Z": "flagged as a result of an official Datzilla investigation",
    },
    "sflag": {
        "0": "U.S. Cooperative Summary of the Day (NCDC DSI-3200)",
        "6": "CDMP Cooperative Summary of the Day (NCDC DSI-3206)",
        "7": "U.S. Cooperative Summary of the Day via WxCoder3 (NCDC DSI-3207)",
        "A": "U.S. Automated Surface Observing System (ASOS) real-time data",
        "a": "Australian data from the Australian Bureau of Meteorology",
        "B": "U.S. ASOS data for October 2000-December 2005 (NCDC DSI-3211)",
        "b": "Belarus update",
        "C": "Environment Canada",
        "D": "Short time delay US National Weather Service CF6 daily summaries provided by the High Plains Regional Climate Center",
        "E": "European Climate Assessment and Dataset (Klein Tank et al., 2002)",
        "F": "U.S. Fort data",
        "G": "Official Global Climate Observing System (GCOS) or other government-supplied data",
        "H": "High Plains Regional Climate Center real-time data",
        "I": "International collection (non U.S. data received through personal contacts)",
        "K": "U.S. Cooperative Summary of the Day data digitized from paper observer forms",
        "M": "Monthly METAR Extract (additional ASOS data)",
        "m": "Data from the Mexican National Water Commission (Comision National del Agua -- CONAGUA)",
        "N": "Community Collaborative Rain, Hail,and Snow (CoCoRaHS)",
        "Q": 'Data from several African countries that had been "quarantined" from public release until permission was granted',
        "R": "NCEI Reference Network Database (Climate Reference Network and Regional Climate Reference Network)",
        "r": "All-Russian Research Institute of Hydrometeorological Information-World Data Center",
        "S": "Global Summary of the Day (NCDC DSI-9618)",
        "s": "China Meteorological Administration/National Meteorological Information Center/Climatic Data Center",
        "T": "SNOwpack TELemtry (SNOTEL) data obtained from the U.S. Department of Agriculture's Natural Resources Conservation Service",
        "U": "Remote Automatic Weather Station (RAWS) data obtained from the Western Regional Climate Center",
        "u": "Ukraine update",
        "W": "WBAN/ASOS Summary of the Day from NCDC's Integrated Surface Data (ISD)",
        "X": "U.S. First-Order Summary of the Day (NCDC DSI-3210)",
        "Z": "Datzilla official additions or replacements",
        "z": "Uzbekistan update",
    },
}


def element_codes(spark: SparkSession) -> DataFrame:
    rows = (
        (code_id, *entry)
        for code_id, entry in enumerate(ELEMENT_DESCRIPTIONS.items(), start=1)
    )
    return create_literal_df(spark, rows, ELEMENT_CODES.ddl)


def flag_codes(spark: SparkSession) -> DataFrame:
    """Return the lookup table for all three flag types, with IDs starting at 1 for each type."""
    rows = (
        (code_id, flag_type, *entry)
        for flag_type, descriptions in FLAG_DESCRIPTIONS.items()
        for code_id, entry in enumerate(descriptions.items(), start=1)
    )
    return create_literal_df(spark, rows, FLAG_CODES.ddl)
