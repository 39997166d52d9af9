"""Readers for the input tables shared by all jobs."""

from pyspark.sql import Column, DataFrame, SparkSession

from beatbook.functions import to_aliased_columns
from beatbook.functions.codes import is_firearm, has_valid_coordinates
from beatbook.functions.parsing import (
    read_bigint,
    read_dollars,
    read_double,
    read_int,
    read_text,
    read_zip,
)
from beatbook.operators.frames import with_columns_evaluated_once
from beatbook.sources import files
from beatbook.sources.csv_files import read_records
from beatbook.sources.curated import read_curated
from beatbook.sources.schemas import (
    ANALYSIS_TYPES,
    union_extracts,
    cast_columns,
    select_typed_columns,
    with_report_names,
    with_standard_names,
)

EXTRACTS = {"archive": "incidents_archive", "current": "incidents_current"}
CURATED_SUBFOLDER = "incidents"


class DataFolder:
    """Typed access to a folder of tables stored as ``NAME.parquet`` or ``NAME.csv`` with a header.

    Incidents are read from ``curated_dir`` if given, then from the ``incidents`` subfolder if ingest
    has written one, and otherwise directly from the two raw extracts.
    """

    def __init__(self, spark: SparkSession, path: str, curated_dir: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.curated_dir = curated_dir

    def location(self, table_name: str) -> str:
        """Return the path of a table's file or folder."""
        for extension in ("parquet", "csv"):
            path = f"{self.path}/{table_name}.{extension}"
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"{self.path} holds neither {table_name}.parquet nor {table_name}.csv."
        )

    def table(self, table_name: str) -> DataFrame:
        """Read a raw table with standardised column names. CSV columns are all strings."""
        path = self.location(table_name)
        if path.endswith(".csv"):
            return with_standard_names(read_records(self.spark, path))
        return with_standard_names(self.spark.read.parquet(path))

    def extract(self, source: str) -> DataFrame:
        """Read the ``archive`` or ``current`` extract as raw strings, with a numeric report number."""
        return cast_columns(
            with_report_names(self.table(EXTRACTS[source])), {"dr_no": "bigint"}
        )

    def extracts(self) -> DataFrame:
        """Union both raw extracts, tagged with ``source_extract``. Empty strings are read as null."""
        archive, current = (
            self.extract(source).selectExpr(f"'{source}' AS source_extract", "*")
            for source in EXTRACTS
        )
        return archive.union(current)

    def curated(self) -> DataFrame:
        """Read all incidents with the curated schema."""
        return cast_columns(self._reports())

    def incidents(
        self, *columns: str, where: Column | str | None = None, year: int | None = None
    ) -> DataFrame:
        """Read the given incident columns (all by default), typed and with an integer ``area``.

        ``where`` filters on string columns and is applied before parsing to allow predicate
        pushdown. ``year`` filters to one report year and requires ``date_rptd`` among the columns.
        """
        df = self._reports(year) if where is None else self._reports(year).filter(where)
        df = (
            select_typed_columns(df, columns)
            if columns
            else cast_columns(df, ANALYSIS_TYPES)
        )
        if year is None:
            return df
        # A range predicate lets Parquet skip row groups from other years.
        return df.filter(
            f"date_rptd BETWEEN DATE'{year:04d}-01-01' AND DATE'{year:04d}-12-31'"
        )

    def located_incidents(
        self, *columns: str, where: Column | str | None = None
    ) -> DataFrame:
        """Read ``lat``, ``lon`` and the given columns for incidents with valid coordinates."""
        return self.incidents("lat", "lon", *columns, where=where).filter(
            has_valid_coordinates()
        )

    def firearm_incidents(self, *columns: str) -> DataFrame:
        """Read ``lat``, ``lon`` and the given columns for firearm incidents with valid coordinates."""
        return self.located_incidents(*columns, where=is_firearm())

    def updates(self) -> DataFrame:
        """Read the change feed, including duplicate deliveries. Report columns stay raw strings."""
        return self.table("incident_updates").selectExpr(
            "bigint(update_id) AS update_id",
            "timestamp(changed_at) AS changed_at",
            "timestamp(published_at) AS published_at",
            "bigint(dr_no) AS dr_no",
            "* EXCEPT (update_id, changed_at, published_at, dr_no)",
        )

    def geocodes(self) -> DataFrame:
        """Read the full geocode lookup table: ``zipcode``, the parsed ``zip``, ``lat`` and ``lon``."""
        df = self.table("geocodes").select(
            *to_aliased_columns(
                zipcode=read_text("zipcode"),
                zip=read_zip("zipcode"),
                lat="lat",
                lon="lon",
            )
        )
        return with_columns_evaluated_once(
            df, lat=read_double("lat"), lon=read_double("lon")
        )

    def incomes(self) -> DataFrame:
        """Read the full income lookup table: ``zip_code`` and ``income`` in whole dollars."""
        return self.table("zip_income").select(
            *to_aliased_columns(
                zip_code=read_text("zip_code"),
                income=read_dollars("estimated_median_income"),
            )
        )

    def stations(self) -> DataFrame:
        """Read all stations and the ``area`` each serves, using a row hash if there is no ID column."""
        df = self.table("stations")
        has_ids = "station_id" in df.columns
        return df.select(
            *to_aliased_columns(
                station_id=(
                    read_bigint("string(station_id)") if has_ids else "xxhash64(*)"
                ),
                area=read_int("prec"),
                division=read_text("division"),
                station_location=read_text("location_text"),
                station_lat=read_double("y"),
                station_lon=read_double("x"),
            )
        )

    def located_stations(self) -> DataFrame:
        """Read the stations with valid coordinates."""
        return self.stations().filter(
            has_valid_coordinates("station_lat", "station_lon")
        )

    def borders(self) -> DataFrame:
        """Read the deduplicated pairs of adjacent reporting districts, ordered so that ``a < b``."""
        valid_borders = self.table("district_borders").filter(
            "rpt_dist_no != '' AND neighbour_dist_no NOT IN ('', rpt_dist_no)"
        )
        pair_columns = "rpt_dist_no, neighbour_dist_no"
        return valid_borders.select(
            *to_aliased_columns(
                a=f"least({pair_columns})", b=f"greatest({pair_columns})"
            )
        ).distinct()

    def _reports(self, year: int | None = None) -> DataFrame:
        curated_dir = self.curated_dir or f"{self.path}/{CURATED_SUBFOLDER}"
        if self.curated_dir or files.exists(self.spark, curated_dir):
            return read_curated(self.spark, curated_dir, year)
        return union_extracts(
            [self.table(table_name) for table_name in EXTRACTS.values()]
        )
