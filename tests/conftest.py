import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("concordia-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="concordia-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="concordia-test-")


@pytest.fixture(scope="session")
def golden_aliases(spark):
    """A four-entity alias table for the sample run (invented codes follow ISO 3166)."""
    rows = [
        ("UNITED STATES", 0, "US", "USA", ["United States of America", "USA", "U.S.A.", "America"]),
        ("GERMANY", 1, "DE", "DEU", ["Deutschland"]),
        ("INDIA", 2, "IN", "IND", ["Bharat"]),
        ("BRAZIL", 3, "BR", "BRA", ["Brasil"]),
    ]
    return spark.createDataFrame(
        rows, "canonical string, position bigint, iso_alpha2 string, iso_alpha3 string, aliases array<string>"
    )


@pytest.fixture(scope="session")
def golden_sources(spark):
    """The two small sample exports: an economic one and a health one."""
    from concordia.sources.tables import SourceSpec

    a = spark.createDataFrame(
        [
            (0, "USA", 23.3, 331.0),
            (1, "usa", 23.3, 331.0),
            (2, "Germany", 4.2, 83.0),
            (3, "GERMANY", None, 83.0),
            (4, "India", 3.7, None),
            (5, "India", 3.7, 1400.0),
        ],
        "row_index bigint, `Country Name` string, GDP_2023 double, Population double",
    )
    b = spark.createDataFrame(
        [
            (0, "USA", "2023-01-01", "77.2 years"),
            (1, "Germany", "23/01/2023", "81.0"),
            (2, "India", "2023.01", "70.1 yrs"),
            (3, "Brazil", "Jan 2023", None),
        ],
        "row_index bigint, Nation string, Year string, Life_Expectancy string",
    )
    spec_a = SourceSpec("world_bank", 0, "Country Name", {"gdp": "GDP_2023", "population": "Population"})
    spec_b = SourceSpec("un", 1, "Nation", {"year": "Year", "life_expectancy": "Life_Expectancy"})
    return [(spec_a, a), (spec_b, b)]
