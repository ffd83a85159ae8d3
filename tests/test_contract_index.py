"""Matching contract numbers to campaign texts through the index, on made-up campaigns."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from exposurekit.operators import campaigns
from exposurekit.sources.tables import SCHEMAS

CAMPAIGNS = (
    "cust_nbr string, cust_nbr_eid string, cust_nbr_anm string, advtsr_id bigint, advtsr_nm string, cmpgn_nm string, "
    "cmpgn_nbr string, cmpgn_id bigint, cmpgn_key bigint, cmpgn_start_dt date, cmpgn_end_dt date"
)


def _campaign(key, number, text, other):
    day = dt.date(2026, 11, 2)
    return (None, number, None, 1, "a", text, other, key, key, day, day)


def _like(text, contract):
    """Whether ``text`` holds ``contract``, where ``_`` is any character and ``%`` any run."""
    parts = {"_": ".", "%": ".*"}
    pattern = "".join(parts.get(c, re.escape(c)) for c in contract)
    return text is not None and re.search(pattern, text, re.DOTALL) is not None


def test_equals_a_test_of_every_pair(spark):
    rng = random.Random(9)
    contracts = ["", "1", "12", "123", "12_4", "1_2", "1%45", "%", "a\\b", "\\", "567890", "5678901", None, "___", "é12", "x__yz1"]
    contracts += ["".join(rng.choices("123", k=rng.randint(1, 6))) for _ in range(40)]
    texts = [None, "", "12", "a\\b 12", "x99yz1", "Émile é12", *("".join(rng.choices("123 4", k=rng.randint(1, 14))) for _ in range(60))]
    numbers = ["1001", "1002"]
    orders = [(i, "NE", c, 10 + i % 2) for i, c in enumerate(contracts * 2)]
    camps = [_campaign(i, rng.choice(numbers), t, rng.choice(texts)) for i, t in enumerate(texts * 2)]
    camps += camps[:3]
    customers = [(i, 10 + i, "c", number, "NE", []) for i, number in enumerate(numbers)]
    found = campaigns.match_campaigns(
        spark.createDataFrame(orders, SCHEMAS["sales_order"]),
        spark.createDataFrame(customers, SCHEMAS["ad_customer"]),
        spark.createDataFrame(camps, CAMPAIGNS),
    )
    expected = Counter(
        (order[3], order[2], camp[8])
        for order in orders
        for camp in camps
        if order[2] is not None
        and camp[1] == numbers[order[3] - 10]
        and (_like(camp[5], order[2]) or _like(camp[6], order[2]))
    )
    assert Counter((r.cust_id, r.ctrc_nbr, r.cmpgn_key) for r in found.collect()) == expected


def test_candidates_grow_with_the_matches_and_not_with_all_pairs(spark):
    rng = random.Random(2)
    for size in (200, 800):
        numbers = rng.sample(range(10**6, 10**7), size)
        contracts = spark.createDataFrame([("1001", str(n)) for n in numbers], "c_nbr string, ctrc_nbr string")
        texts = spark.createDataFrame(
            [("1001", i, None, f"Spring {n} sale") for i, n in enumerate(numbers)],
            "candidate_nbr string, cmpgn_key bigint, cmpgn_nbr string, cmpgn_nm string",
        )
        found = campaigns.contract_candidates(contracts.withColumn("grams", campaigns._contract_grams("ctrc_nbr")), texts)
        pairs = found.where(F.col("ctrc_nbr").isNotNull()).count()
        assert size <= pairs <= 4 * size
