"""Client selection and campaign matching on small hand-built tables, edge cases included."""

from __future__ import annotations

import datetime as dt

from exposurekit.operators import campaigns, clients
from exposurekit.sources.tables import SCHEMAS

OPEN = dt.date(2099, 12, 31)


def _customers(spark):
    rows = [
        (1, 10, "Acme", " 1001 ", "STLOUIS", []),
        (2, 10, "Acme", "1001", "NE", []),
        (3, 11, "Bolt", "1002", "NE", []),
        (4, 12, "Null Co", None, "NE", []),
        (5, 13, "Wide Nbr", "12345678901234", "NE", []),
    ]
    return spark.createDataFrame(rows, SCHEMAS["ad_customer"])


def _master(spark):
    rows = [
        ("1001", "ACME CORP", "SAINTLOUIS", "SL", OPEN),
        ("1001  ", "ACME CORP NE", "NE", "NE", OPEN),
        ("1001", "ACME OLD", "NE", "NE", dt.date(2020, 1, 1)),
        ("1002", "BOLT A", "NE", None, OPEN),
        ("1002", "BOLT B", "NE", "NB", OPEN),
        ("12345678901234", "WIDE", "NE", "NE", OPEN),
    ]
    return spark.createDataFrame(rows, SCHEMAS["customer_master"])


def test_conform_trims_aliases_region_and_keeps_fan_out(spark):
    got = sorted(tuple(r) for r in clients.conform_clients(_customers(spark), _master(spark)).collect())
    assert got == [
        (1, "ACME CORP", "1001", "SAINTLOUIS", "SL-1001"),
        (2, "ACME CORP NE", "1001", "NE", "NE-1001"),
        (3, "BOLT A", "1002", "NE", None),
        (3, "BOLT B", "1002", "NE", "NB-1002"),
        (5, "WIDE", "12345678901234", "NE", "NE-1234567890"),
    ]


def test_opt_in_admits_a_number_in_every_region_with_fan_out(spark):
    accounts = [
        ("A1", "One", "2099/12/31", 1, [(" 1001", "Account", "Y")], [(0, "x #siteattribution y")]),
        ("A2", "Two", "2099-12-31", 1, [("1001", "Account", "Y")], [(0, "#SiteAttribution")]),
        ("A3", "Off", "2099-12-31", 0, [("1002", "Account", "Y")], [(0, "#SITEATTRIBUTION")]),
        ("A4", "Deleted", "2099-12-31", 1, [("1002", "Account", "Y")], [(1, "#SITEATTRIBUTION")]),
        ("A5", "Spaced", "2099-12-31", 1, [("1002", "Account", "Y")], [(0, "# SITEATTRIBUTION")]),
        ("A6", "Agency", "2099-12-31", 1, [("1002", "Agency", "Y")], [(0, "#SITEATTRIBUTION")]),
    ]
    opted = clients.opted_in_accounts(spark.createDataFrame(accounts, SCHEMAS["crm_account"]))
    assert sorted(tuple(r) for r in opted.collect()) == [(" 1001", "A1", "One"), ("1001", "A2", "Two")]
    k = clients.conform_clients(_customers(spark), _master(spark))
    chosen = clients.scheduled_clients(k, opted)
    assert sorted(r.customer_key for r in chosen.collect()) == [1, 1, 2, 2]


def test_on_demand_list_is_exact_and_repeats_once(spark):
    k = clients.conform_clients(_customers(spark), _master(spark))
    assert sorted(r.customer_key for r in clients.on_demand_clients(k, ["1001", "1001", " 1002"]).collect()) == [1, 2]
    assert clients.on_demand_clients(k, []).count() == 0
    listed = spark.createDataFrame([("1002",), ("1002",)], "n string")
    assert sorted(r.client_name for r in clients.on_demand_clients(k, listed).collect()) == ["BOLT A", "BOLT B"]


def _campaign_rows(spark):
    ts = dt.datetime
    rows = [
        (100, 1, "C-123", "Spring", 7, 70, "(EXT-1001)", "Acme&&", ts(2026, 11, 1), ts(2026, 11, 30), []),
        (101, 2, "none", "Flight 91234", 7, 70, "(EXT-1001)", "Acme&&", ts(2026, 11, 1), ts(2026, 11, 30), []),
        (102, 3, "123", "x", 7, 70, "(EXT-1001)", "Acme&&", ts(2026, 11, 5, 9), ts(2026, 11, 5, 8), []),
        (103, 4, "123", "x", 7, 70, "(EXT-1001)", "Acme&&", ts(2026, 11, 5), ts(2026, 11, 4), []),
        (104, 5, "123", "x", 7, 70, "(EXT-1001)", "Acme&&", ts(2026, 11, 5), None, []),
        (105, 6, "X456Y", "x", 8, 80, "CHR 1002", "Bolt 1002", ts(2026, 11, 1), ts(2026, 11, 2), []),
    ]
    return spark.createDataFrame(rows, SCHEMAS["ad_campaign"])


def test_matching_rules(spark):
    customers = _customers(spark)
    camp = _campaign_rows(spark)
    parsed = campaigns.parse_advertisers(camp)
    assert {(r.ad_key, r.cust_nbr_eid, r.cust_nbr_anm) for r in parsed.collect()} == {(7, "1001", "Acme&&"), (8, "1002", None)}
    by_end = {r.ad_key: r.cust_nbr_anm for r in campaigns.parse_advertisers(camp, "end").collect()}
    assert by_end == {7: "Acme&", 8: "1002"}
    ac = campaigns.advertiser_campaigns(camp, campaigns.resolve_advertisers(parsed, customers))
    orders = spark.createDataFrame(
        [(1, "STLOUIS", "123", 10), (2, "NE", "123", 10), (2, "NE", "123", 10), (3, "NE", "4_6", 11),
         (4, "NE", None, 10), (5, "XX", "123", 10)],
        SCHEMAS["sales_order"],
    )
    got = sorted((r.cust_key, r.cmpgn_key) for r in campaigns.match_campaigns(orders, customers, ac).collect())
    # Customer 1's number is padded, so it never matches; 102 ends earlier on its start day and stays live.
    assert got == [(2, 100), (2, 100), (2, 101), (2, 101), (2, 102), (2, 102), (3, 105)]
    reasons = {r.ord_nbr: r.reason for r in campaigns.unmatched_orders(orders, customers, ac).collect()}
    assert reasons == {1: "no_campaign", 4: "no_contract", 5: "no_customer"}
    cancelled = {r.cmpgn_key: r.reason for r in campaigns.cancelled_campaigns(camp).collect()}
    assert cancelled == {103: "ends_before_start", 104: "no_end"}
