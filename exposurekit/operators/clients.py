"""Client selection: CRM opt-in, conformed clients and the two client lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.functions import OPEN_END_TEXTS, is_current, region_alias, trim_spaces
from exposurekit.sources import views

# Opportunity tag that opts an account in; compared with the upper-cased text.
OPT_IN_TAG = "#SITEATTRIBUTION"

CLIENT_COLUMNS = ["customer_key", "client_name", "cust_nbr", "eclipse_regn_nm", "client_id"]


def opted_in_accounts(crm_account: DataFrame, tag: str = OPT_IN_TAG) -> DataFrame:
    """Traffic ids of current, in-use accounts with an undeleted, tagged opportunity.

    Columns ``cstm_trfc_id, acct_id, acct_nm``, distinct.  Texts are compared
    untrimmed; only the tag search ignores case.
    """
    tagged = F.exists(
        "opportunities",
        lambda o: (o["src_del_flg"] == 0) & F.upper(o["desc_attribution"]).contains(tag),
    )
    accounts = crm_account.where(
        F.col("eff_end_dt").isin(*OPEN_END_TEXTS) & (F.col("sf_use_flg") == 1) & tagged
    )
    return (
        views.crm_traffic_ids(accounts)
        .where((F.col("current_flg") == "Y") & (F.col("cstm_trfc_typ") == "Account"))
        .select("cstm_trfc_id", "acct_id", "acct_nm")
        .distinct()
    )


def conform_clients(ad_customer: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Customers matched to their current master row by trimmed number and aliased region.

    One row per (customer, current master row) pair; no dedup.  ``client_id``
    is the master's source code, '-', and the first ten characters of the
    trimmed number.
    """
    customers = ad_customer.select(
        F.col("cust_key").alias("customer_key"),
        trim_spaces("cust_nbr").alias("cust_nbr"),
        region_alias("eclipse_regn_nm").alias("eclipse_regn_nm"),
    )
    master = customer_master.where(is_current("eff_end_dt")).select(
        trim_spaces("cust_nbr").alias("m_nbr"), F.col("rbi_src"), F.col("cust_nm"), F.col("rbi_src_cd")
    )
    joined = customers.join(
        master,
        (customers["cust_nbr"] == master["m_nbr"]) & (customers["eclipse_regn_nm"] == master["rbi_src"]),
        "inner",
    )
    return joined.select(
        "customer_key",
        F.col("cust_nm").alias("client_name"),
        "cust_nbr",
        "eclipse_regn_nm",
        F.concat(F.col("rbi_src_cd"), F.lit("-"), F.substring("cust_nbr", 1, 10)).alias("client_id"),
    )


def scheduled_clients(clients: DataFrame, opted_in: DataFrame) -> DataFrame:
    """Conformed clients whose number is an opted-in traffic id, in any region.

    One row per matching pair, so two accounts listing one number give that
    client twice; the row count is the load's reported client count.
    """
    ids = opted_in.select(trim_spaces("cstm_trfc_id").alias("trfc_nbr"))
    return clients.join(ids, clients["cust_nbr"] == ids["trfc_nbr"], "inner").select(*CLIENT_COLUMNS)


def on_demand_clients(clients: DataFrame, client_numbers: Iterable[str] | DataFrame) -> DataFrame:
    """Conformed clients whose trimmed number equals an entry of the caller's list.

    Entries are used as given (not trimmed, case-sensitive); repeats in the
    list do not repeat rows.  A one-column DataFrame is accepted for long lists.
    """
    if isinstance(client_numbers, DataFrame):
        numbers = client_numbers.select(client_numbers.columns[0]).toDF("wanted_nbr")
        return clients.join(numbers, clients["cust_nbr"] == numbers["wanted_nbr"], "left_semi")
    wanted = sorted(set(client_numbers))
    if not wanted:
        return clients.where(F.lit(False))
    return clients.where(F.col("cust_nbr").isin(*wanted))
