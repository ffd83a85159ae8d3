"""Ad-server campaign matching: advertisers to customer numbers, campaigns to orders.

Every input here is dimension-sized (advertisers, campaigns, customers,
orders), so joins carry no broadcast hint: adaptive execution picks broadcast
or shuffle from the sizes it measures at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.functions import contains_like, customer_number_candidate, trim_spaces
from exposurekit.sources import views

# Anchor the name route uses by default: the literal text '&&'.
DEFAULT_NAME_TERMINATOR = "&&"

MATCH_COLUMNS = [
    "cust_key",
    "cust_id",
    "ctrc_nbr",
    "eclipse_regn_nm",
    "strt_dt",
    "end_dt",
    "cmpgn_key",
    "advtsr_id",
    "advtsr_nm",
]


def parse_advertisers(ad_campaign: DataFrame, name_terminator: str = DEFAULT_NAME_TERMINATOR) -> DataFrame:
    """Two candidate customer numbers per distinct advertiser.

    ``cust_nbr_eid`` comes from the free-text external id, ``cust_nbr_anm``
    from the name; ``name_terminator="end"`` anchors the name route at the end
    of the text instead of at the literal default.
    """
    return (
        views.advertiser_dim(ad_campaign)
        .select(
            F.col("advtsr_key").alias("ad_key"),
            "advtsr_id",
            "advtsr_xtrn_id",
            "advtsr_nm",
            customer_number_candidate("advtsr_xtrn_id", "end").alias("cust_nbr_eid"),
            customer_number_candidate("advtsr_nm", name_terminator).alias("cust_nbr_anm"),
        )
        .distinct()
    )


def known_customer_numbers(ad_customer: DataFrame) -> DataFrame:
    """Distinct trimmed customer numbers of the advertising customers."""
    return ad_customer.select(trim_spaces("cust_nbr").alias("known_nbr")).where(F.col("known_nbr").isNotNull()).distinct()


def resolve_advertisers(parsed: DataFrame, ad_customer: DataFrame) -> DataFrame:
    """Adds ``cust_nbr``: the id candidate if it is a known number, else the name candidate if known.

    Every advertiser is kept; the number set is de-duplicated first, so
    repeated customer numbers never multiply rows.
    """
    known = known_customer_numbers(ad_customer)
    by_eid = known.select(F.col("known_nbr").alias("eid_hit"))
    by_anm = known.select(F.col("known_nbr").alias("anm_hit"))
    return (
        parsed.join(by_eid, parsed["cust_nbr_eid"] == by_eid["eid_hit"], "left")
        .join(by_anm, parsed["cust_nbr_anm"] == by_anm["anm_hit"], "left")
        .select(*parsed.columns, F.coalesce("eid_hit", "anm_hit").alias("cust_nbr"))
    )


def advertiser_campaigns(ad_campaign: DataFrame, resolved: DataFrame) -> DataFrame:
    """Distinct campaigns with their advertiser's candidates and flight dates."""
    camp = ad_campaign.select(
        "advtsr_key", "cmpgn_nm", "cmpgn_nbr", "cmpgn_id", "cmpgn_key", "cmpgn_start_ts", "cmpgn_end_ts"
    )
    adv = resolved.select("ad_key", "cust_nbr", "cust_nbr_eid", "cust_nbr_anm", "advtsr_id", "advtsr_nm")
    return (
        camp.join(adv, camp["advtsr_key"] == adv["ad_key"], "inner")
        .select(
            "cust_nbr",
            "cust_nbr_eid",
            "cust_nbr_anm",
            "advtsr_id",
            "advtsr_nm",
            "cmpgn_nm",
            "cmpgn_nbr",
            "cmpgn_id",
            "cmpgn_key",
            F.to_date("cmpgn_start_ts").alias("cmpgn_start_dt"),
            F.to_date("cmpgn_end_ts").alias("cmpgn_end_dt"),
        )
        .distinct()
    )


#: Characters in one entry of the index over campaign texts.
GRAM = 3
#: Parts that one customer's contracts are tested in, where the index can't serve them.
CONTRACT_PARTS = 16


def _candidate_rows(campaigns: DataFrame) -> DataFrame:
    """One row per distinct non-NULL candidate number of each live campaign.

    Turns the ``eid = n OR anm = n`` join into an equi-join without changing
    multiplicity: equal candidates collapse to one row.
    """
    live = campaigns.where(F.col("cmpgn_end_dt") >= F.col("cmpgn_start_dt"))
    return live.select(
        "*",
        F.explode(
            F.array_distinct(F.filter(F.array("cust_nbr_eid", "cust_nbr_anm"), lambda x: x.isNotNull()))
        ).alias("candidate_nbr"),
    )


def _orders_with_customers(sales_order: DataFrame, ad_customer: DataFrame) -> DataFrame:
    customers = views.customer_dim(ad_customer).select(
        "cust_key", "cust_id", F.col("eclipse_regn_nm").alias("c_regn"), F.col("cust_nbr").alias("c_nbr")
    )
    return sales_order.join(
        customers,
        (sales_order["cust_id"] == customers["cust_id"]) & (sales_order["eclipse_regn_nm"] == customers["c_regn"]),
        "inner",
    ).select(
        "ord_nbr",
        sales_order["eclipse_regn_nm"],
        "ctrc_nbr",
        sales_order["cust_id"],
        "cust_key",
        "c_nbr",
    )


def _grams(text: F.Column) -> F.Column:
    """Every run of ``GRAM`` characters of a text; none for a shorter or a NULL one."""
    runs = F.transform(F.sequence(F.lit(1), F.char_length(text) - GRAM + 1), lambda at: F.substr(text, at, F.lit(GRAM)))
    return F.when(F.char_length(text) >= GRAM, runs).otherwise(F.array().cast("array<string>"))


def _contract_grams(contract: str) -> F.Column:
    """Runs of characters that every text with the contract number holds, wildcards left out."""
    return F.array_distinct(F.flatten(F.transform(F.split(contract, "[_%]"), _grams)))


def contract_candidates(contracts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``c_nbr, ctrc_nbr, cmpgn_key`` that an index over the campaign texts leaves to be tested.

    ``contracts`` are distinct ``c_nbr, ctrc_nbr, grams`` with at least one gram; ``campaigns`` have
    ``candidate_nbr, cmpgn_key, cmpgn_nbr, cmpgn_nm``. Each contract looks up its customer's rarest gram
    only, and drops out at once if one of its grams is in no text.
    """
    index = campaigns.select(
        F.col("candidate_nbr").alias("c_nbr"),
        "cmpgn_key",
        F.explode(F.array_union(_grams(F.col("cmpgn_nbr")), _grams(F.col("cmpgn_nm")))).alias("gram"),
    ).distinct()
    found = index.groupBy("c_nbr", "gram").agg(F.count("*").alias("campaigns"))
    rarest = (
        contracts.select("c_nbr", "ctrc_nbr", F.size("grams").alias("grams"), F.explode("grams").alias("gram"))
        .join(found, ["c_nbr", "gram"])
        .groupBy("c_nbr", "ctrc_nbr", "grams")
        .agg(F.count("*").alias("known"), F.min(F.struct("campaigns", "gram"))["gram"].alias("gram"))
        .where("known = grams")
    )
    return rarest.join(index, ["c_nbr", "gram"]).select("c_nbr", "ctrc_nbr", "cmpgn_key")


def _contract_matches(oc: DataFrame, campaigns: DataFrame, cols: list[str]) -> DataFrame:
    """Campaign rows matching each distinct (customer number, contract number) of ``oc``.

    The LIKE is tested once per distinct pair that the index over campaign texts finds, however many order
    rows repeat it. Contracts without ``GRAM`` plain characters in a row have no entry to look up; they are
    tested against all campaigns of their customer, dealt into ``CONTRACT_PARTS`` parts so that one
    customer's tests run in many tasks. A NULL contract never matches and is dropped here.
    """
    keys = oc.select("c_nbr", "ctrc_nbr").where(F.col("ctrc_nbr").isNotNull()).distinct()
    keys = keys.withColumn("grams", _contract_grams("ctrc_nbr"))
    cand = _candidate_rows(campaigns).withColumnRenamed("candidate_nbr", "c_nbr")
    rows = cand.select("c_nbr", "cmpgn_nbr", "cmpgn_nm", F.col("cmpgn_key").alias("found_key"), *cols)

    indexed = contract_candidates(keys.where(F.size("grams") > 0), _candidate_rows(campaigns))
    looked_up = indexed.withColumnRenamed("cmpgn_key", "found_key").join(rows, ["c_nbr", "found_key"])
    plain = keys.where(F.size("grams") == 0).select(
        "c_nbr", "ctrc_nbr", F.pmod(F.hash("ctrc_nbr"), F.lit(CONTRACT_PARTS)).alias("part")
    )
    parts = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(CONTRACT_PARTS - 1))))
    tested = looked_up.unionByName(plain.join(parts, ["c_nbr", "part"]).drop("part"))
    return tested.where(contains_like("cmpgn_nbr", "ctrc_nbr") | contains_like("cmpgn_nm", "ctrc_nbr")).select(
        "c_nbr", "ctrc_nbr", *cols
    )


def match_campaigns(sales_order: DataFrame, ad_customer: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Orders linked to campaigns by customer number and contract number; no dedup.

    A campaign matches an (order, customer) pair when either candidate equals
    the customer's untrimmed number, its number or name contains the contract
    by LIKE rules, and its flight does not end before it starts.  One row per
    (order row, customer, campaign row) triple.
    """
    oc = _orders_with_customers(sales_order, ad_customer)
    cols = ["cmpgn_start_dt", "cmpgn_end_dt", "cmpgn_key", "advtsr_id", "advtsr_nm"]
    pairs = _contract_matches(oc, campaigns, cols)
    joined = oc.join(pairs, ["c_nbr", "ctrc_nbr"], "inner")
    return joined.select(
        "cust_key",
        "cust_id",
        "ctrc_nbr",
        "eclipse_regn_nm",
        F.col("cmpgn_start_dt").alias("strt_dt"),
        F.col("cmpgn_end_dt").alias("end_dt"),
        "cmpgn_key",
        "advtsr_id",
        "advtsr_nm",
    )


def cancelled_campaigns(ad_campaign: DataFrame) -> DataFrame:
    """Campaigns treated as cancelled: no end, no start, or ending on a date before it starts."""
    c = ad_campaign.select(
        "cmpgn_key",
        "cmpgn_id",
        "advtsr_key",
        F.to_date("cmpgn_start_ts").alias("start_dt"),
        F.to_date("cmpgn_end_ts").alias("end_dt"),
    )
    reason = (
        F.when(F.col("end_dt").isNull(), "no_end")
        .when(F.col("start_dt").isNull(), "no_start")
        .when(F.col("end_dt") < F.col("start_dt"), "ends_before_start")
    )
    return c.withColumn("reason", reason).where(F.col("reason").isNotNull())


def unmatched_orders(sales_order: DataFrame, ad_customer: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct orders no campaign matches, with the first reason that applies."""
    orders = sales_order.select("ord_nbr", "eclipse_regn_nm", "ctrc_nbr", "cust_id").distinct()
    oc = _orders_with_customers(orders, ad_customer)
    pairs = _contract_matches(oc, campaigns, []).distinct()
    matched = oc.join(pairs, ["c_nbr", "ctrc_nbr"], "left_semi").select("ord_nbr").distinct()
    # Order rows equal in ord_nbr are copies, so the order number identifies a distinct order.
    has_customer = oc.select("ord_nbr").distinct().withColumn("has_customer", F.lit(True))
    return (
        orders.join(matched, "ord_nbr", "left_anti")
        .join(has_customer, "ord_nbr", "left")
        .select(
            "ord_nbr",
            "eclipse_regn_nm",
            "ctrc_nbr",
            "cust_id",
            F.when(F.col("has_customer").isNull(), "no_customer")
            .when(F.col("ctrc_nbr").isNull(), "no_contract")
            .otherwise("no_campaign")
            .alias("reason"),
        )
    )


def unresolved_advertisers(resolved: DataFrame) -> DataFrame:
    """Advertisers with no known customer number, and why."""
    return resolved.where(F.col("cust_nbr").isNull()).select(
        "ad_key",
        "advtsr_id",
        "advtsr_xtrn_id",
        "advtsr_nm",
        "cust_nbr_eid",
        F.when(F.col("cust_nbr_eid").isNull() & F.col("cust_nbr_anm").isNull(), "no_candidate")
        .otherwise("unknown_number")
        .alias("reason"),
    )
