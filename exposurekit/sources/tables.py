"""Declared schemas of the exposure source tables and a reader for them.

Tables are read with their declared schema, never inferred, so a drifted file
fails loudly instead of silently changing types.  A table is either a Parquet
path under a root directory (``<root>/<name>.parquet``) or, through
``overrides``, a catalog table name or an explicit path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SPOT = T.StructType([T.StructField("spot_key", T.LongType()), T.StructField("spot_ttl", T.StringType())])
_TRAFFIC_ID = T.StructType(
    [
        T.StructField("cstm_trfc_id", T.StringType()),
        T.StructField("cstm_trfc_typ", T.StringType()),
        T.StructField("current_flg", T.StringType()),
    ]
)
_OPPORTUNITY = T.StructType(
    [T.StructField("src_del_flg", T.IntegerType()), T.StructField("desc_attribution", T.StringType())]
)
_CREATIVE = T.StructType(
    [
        T.StructField("crtv_key", T.LongType()),
        T.StructField("crtv_id", T.LongType()),
        T.StructField("crtv_nm", T.StringType()),
    ]
)
_ZONE_ZIP = T.StructType([T.StructField("zip_key", T.LongType()), T.StructField("sys_eff_end_dt", T.DateType())])
_MARKET_ZIP = T.StructType([T.StructField("zip_key", T.LongType()), T.StructField("eff_end_dt", T.DateType())])


# Column types used by the source and extract tables, by their SQL names.
_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(38,0)": T.DecimalType(38, 0),
    "decimal(18,6)": T.DecimalType(18, 6),
}


def flat_schema(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."`` using the types above.

    Built without a session, so the module imports before Spark starts.
    """
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "tuning_event": flat_schema(
        "ad_evnt_key bigint, cust_key bigint, ord_nbr bigint, eclipse_regn_nm string, stn_key bigint, "
        "spot_key bigint, dma_cd_key bigint, sbsc_guid_key bigint, spot_lgth int, ad_evnt_start_dt date, "
        "ad_evnt_start_ts timestamp_ntz, ad_tuning_evnt_start_ts timestamp_ntz, ad_tuning_evnt_end_ts timestamp_ntz"
    ),
    "ad_airing": flat_schema(
        "ad_evnt_key bigint, stn_key bigint, stn_norm_nm string, ad_evnt_start_dt date, syscode bigint"
    ),
    "stream_event": flat_schema(
        "ad_evnt_key bigint, site_key bigint, site_nm string, sbsc_guid_key bigint, stn_key bigint, "
        "dma_key bigint, evnt_utc_ts timestamp_ntz, evnt_dur int, crtv_key bigint, site_sctn_key bigint, "
        "parsed_dvic_nm string, advtsr_key bigint, cmpgn_key bigint, evnt_utc_dt date, exclude_rec int, "
        "evnt_nm string"
    ),
    "ad_customer": T.StructType(
        flat_schema("cust_key bigint, cust_id bigint, cust_nm string, cust_nbr string, eclipse_regn_nm string").fields
        + [T.StructField("spots", T.ArrayType(_SPOT))]
    ),
    "customer_master": flat_schema(
        "cust_nbr string, cust_nm string, rbi_src string, rbi_src_cd string, eff_end_dt date"
    ),
    "crm_account": T.StructType(
        flat_schema("acct_id string, acct_nm string, eff_end_dt string, sf_use_flg int").fields
        + [
            T.StructField("traffic_ids", T.ArrayType(_TRAFFIC_ID)),
            T.StructField("opportunities", T.ArrayType(_OPPORTUNITY)),
        ]
    ),
    "order_plan": flat_schema(
        "ord_nbr bigint, line_nbr bigint, wk_strt_dt date, pln_impr_cnt bigint, pln_bdgt_amt bigint, eff_end_dt date"
    ),
    "secret_finding": flat_schema(
        "rvw_key bigint, cand_txt string, line_txt string, vrdct_txt string, rvw_ts timestamp_ntz"
    ),
    "late_tuning": flat_schema(
        "ad_evnt_key bigint, sbsc_guid_key bigint, ad_tuning_evnt_start_ts timestamp_ntz, arrv_ts timestamp_ntz"
    ),
    "late_stream": flat_schema("ad_evnt_key bigint, arrv_ts timestamp_ntz"),
    "sales_order": flat_schema("ord_nbr bigint, eclipse_regn_nm string, ctrc_nbr string, cust_id bigint"),
    "ad_campaign": T.StructType(
        flat_schema(
            "cmpgn_key bigint, cmpgn_id bigint, cmpgn_nbr string, cmpgn_nm string, advtsr_key bigint, "
            "advtsr_id bigint, advtsr_xtrn_id string, advtsr_nm string, cmpgn_start_ts timestamp_ntz, "
            "cmpgn_end_ts timestamp_ntz"
        ).fields
        + [T.StructField("creatives", T.ArrayType(_CREATIVE))]
    ),
    "household_link": flat_schema("sia_id string, sbsc_guid_key bigint, blockgraph_id string, curr_flg string"),
    "subscriber": flat_schema("sbsc_guid_key bigint, sia_id string, zip_key bigint, eff_end_dt date"),
    "ad_zone": T.StructType(
        flat_schema("syscode_key bigint, syscode bigint, utc_offst_num int, inact_ind int, eff_end_dt date").fields
        + [T.StructField("zips", T.ArrayType(_ZONE_ZIP))]
    ),
    "market": T.StructType(
        flat_schema("dma_cd_key bigint, dma_cd string").fields + [T.StructField("zips", T.ArrayType(_MARKET_ZIP))]
    ),
}


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source with its declared schema.

    ``location`` is a Parquet path, or a catalog table name when it contains
    no path separator and no scheme.
    """
    schema = SCHEMAS[name]
    if "/" not in location and ":" not in location:
        return spark.table(location).select(*[f.name for f in schema.fields])
    return spark.read.schema(schema).parquet(location)


class Tables:
    """Lazy accessors for the source tables under one root directory.

    ``Tables(spark, root).tuning_event`` reads ``<root>/tuning_event.parquet``.
    ``overrides`` maps a logical name to a catalog table or another path.
    Each accessor returns a fresh lazy DataFrame; nothing is read until an
    action runs, so Catalyst can prune columns and push filters into the scan.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, overrides: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.overrides = dict(overrides or {})

    def location(self, name: str) -> str:
        if name in self.overrides:
            return self.overrides[name]
        if self.root is None:
            raise ValueError(f"no location for source table {name!r}")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown source table {name!r}")
        return read_table(self.spark, self.location(name), name)

    def crosswalk(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """A map derived from the tables: the stored one that ``overrides`` names, or else computed now."""
        return self.spark.table(self.overrides[name]) if name in self.overrides else compute()

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
