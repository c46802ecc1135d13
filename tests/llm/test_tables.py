import re
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkwell.llm.chat_repair import CLOSING_COST, MATRIX, NEXT, repair, repair_conversations
from inkwell.llm.mixing import sampling_plan
from inkwell.llm.pseudonyms import iban_remainder, pseudonymize
from inkwell.llm.sharding import assign_shards, pack
from inkwell.llm.url_rules import judge_urls


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=6))
def test_repair_is_legal_and_cheapest(roles):
    best = min((sum(MATRIX[r][a, b] for r, a, b in zip(roles, (0, *path), path)) + CLOSING_COST[(0, *path)[-1]]
                for path in product(range(4), repeat=len(roles))), default=0)
    state, cost = 0, 0
    for role, step in repair(roles):
        for empty in step.inserted:
            assert empty in NEXT[state]
            state = empty
        assert role == state if step.merged else role in NEXT[state]
        state, cost = role, cost + step.cost
    assert np.isclose(cost + CLOSING_COST[state], best)


def test_conversations_in_parts_equal_whole_ones(spark):
    # Turns made up for the test, with roles out of order.
    roles = ["user", "user", "assistant", "system", None, "assistant", "assistant", "robot", "user"]
    rows = [(1, i, roles[i * i % 9], f"t{i}") for i in range(60)] + [(2, 0, "assistant", "<|end|>"), (2, 0, "assistant", "<|end|>"),
            (3, None, None, None), (None, 1, "user", "a"), (None, 1, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("x"))

    def rendered(part_turns):
        found = repair_conversations(turns, part_turns=part_turns).collect()
        texts = {r.conversation or r.text: r.text for r in found}
        assert len(texts) == len(found)
        return texts, sum(r.merged + 2 * r.inserted + 3 * r.relabelled for r in found)

    whole, cost = rendered(512)
    in_parts, cost_in_parts = rendered(7)
    # Several repairs can be the cheapest, so only their cost is the same.
    assert cost == cost_in_parts and whole.keys() == in_parts.keys() and len(whole) == 5
    assert whole[2] == "<|user|>\n\n<|end|>\n<|assistant|>\n< |end|>\n<|end|>\n"
    for text in (whole[1], in_parts[1]):
        order = re.findall(r"<\|(user|assistant)\|>", text)
        assert all(a != b for a, b in zip(order, order[1:])) and order[-1] == "assistant"
        assert re.findall(r"t\d+", text) == [f"t{i}" for i in range(60)]
    assert repair_conversations(turns.limit(0)).count() == 0


def fits(host, path, rule):
    return (host == rule[0] or host.endswith("." + rule[0])) and path.startswith(rule[1])


def test_url_rules_equal_a_test_of_every_rule(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("example.com", "/en/x", "allow"), ("net", "/es/", "block"), ("a.net", "", "block"), ("a.net", "", "allow")]
    hosts = ["com", "example.com", "www.example.com", "m.www.example.com", "badexample.com", "net", "a.net", "b.a.net", "aa.net", "org"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en/xy?q=/es/", "/es/1#top")]
    urls += [None, "", "no scheme.com/en/", "HTTP://WWW.Example.com/en/A", "x://a.net/://b", *["http://a.net/hot"] * 300]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").withColumn("rule", F.lit(1))
    table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: r for r in judge_urls(pages, table).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fitting = sorted((r for r in rules if fits(host, path, r)), key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]))
        rule, verdict = (fitting[-1][0] + fitting[-1][1], fitting[-1][2]) if fitting else (None, "allow")
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, rule, verdict)


def test_mix_meets_its_targets(spark):
    docs = spark.range(6000).selectExpr(
        "id as doc_id", "repeat('word ', 20) as text", "if(id % 3 = 0, 'big', concat('s', id % 10)) as source",
        "if(id % 7 = 0, null, 'en') as lang", "'old' as probability")
    shares = {"source": {"big": 1.0, **{f"s{i}": 1.0 for i in range(10)}}}
    plan = sampling_plan(docs, keep_share=0.2, shares=shares).cache()
    assert plan.count() == 6000
    expected = {r.source: r.t for r in plan.groupBy("source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()}
    assert max(expected.values()) / min(expected.values()) < 1.05
    taken = plan.where("sampled").agg(F.sum("tokens")).first()[0] / plan.agg(F.sum("tokens")).first()[0]
    assert 0.17 < taken < 0.23
    assert sampling_plan(docs.limit(0)).count() == 0


def test_shards_are_equal_and_slots_have_no_gaps(spark):
    docs = spark.range(4000).selectExpr(
        "if(id % 50 = 0, null, id) as doc_id", "case when id % 3 = 0 then 'hot text' when id % 31 = 0 then null "
        "else repeat(cast(id as string), cast(id % 400 as int)) end as text", "'old' as shard")
    placed = assign_shards(docs, 8).cache()
    sizes = placed.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16).alias("b"), F.count("*").alias("n")).collect()
    assert len(sizes) == 8 and placed.count() == 4000
    assert max(r.b for r in sizes) < 1.02 * min(r.b for r in sizes)
    together = placed.where("text <> 'hot text'").groupBy("text").agg(F.countDistinct("shard").alias("n"))
    assert together.where("n > 1").count() == 0
    units = placed.groupBy("shard", "unit", "unit_start").count().orderBy("shard", "unit_start").collect()
    for a, b in zip(units, units[1:]):
        assert b.unit_start == (a.unit_start + a["count"] if a.shard == b.shard else 0)
    assert assign_shards(docs.limit(0), 8).count() == 0


def test_packing_keeps_small_groups_whole():
    placed = pack(np.ones((40, 3)), np.arange(40) // 2, 4)
    assert (placed[::2] == placed[1::2]).all() and (np.bincount(placed) == 10).all()


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Numbers and addresses invented for the test.
    values = ["4111 1111 1111 1111", "4111111111111111", "4111111111111112", "GB82 WEST 1234 5698 7654 32", "2024-02-29", "29.02.2024",
              "31/02/2020", "10.0.0.1", "300.1.1.1", "+1 (017) 555-7713", "a.b7@c.de", "", None, "plain text"]
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc_id long, text string")
    new = [r.text for r in pseudonymize(docs, "key").orderBy("doc_id").collect()]
    assert new == [r.text for r in pseudonymize(docs.coalesce(1), "key").orderBy("doc_id").collect()]
    for i, (old, renewed) in enumerate(zip(values, new)):
        assert (old == renewed) == (i in (2, 6, 8, 11, 12, 13)), (old, renewed)
        if old:
            # Dates and octets may change their digits' places, all else keeps its shape.
            assert i == 7 or re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", old)))[:4] == re.sub(
                r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", renewed)))[:4]
    assert new[0].replace(" ", "") == new[1] and luhn(new[1])
    assert new[4].split("-") == new[5].split(".")[::-1]
    iban = spark.range(1).select(iban_remainder(F.lit(new[3].replace(" ", "")))).first()[0]
    assert iban == 1


def test_pseudonyms_never_meet(spark):
    cards = spark.range(0, 3000, 1, 6).selectExpr("id as doc_id", "format_string('%016d', id * 7919) as old", "format_string('%016d', id * 7919) as text")
    rows = pseudonymize(cards, "key").collect()
    assert len({r.text for r in rows}) == len(rows)
    assert all((r.old != r.text) == luhn(r.old) for r in rows)


def test_very_long_addresses_and_the_hidden_key(spark):
    text = "x1@" + "a." * 20_000 + "com and 8.8.8.8"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    new = pseudonymize(docs, "top-secret")
    assert new.columns == docs.columns
    row = new.first()
    assert row.text != text and row.text.count(".") == text.count(".") and "8.8.8.8" not in row.text
    assert "top-secret" not in new._jdf.queryExecution().toString()


def renewed(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonymize(docs, "key").orderBy("doc_id").collect()]


def test_addresses_of_single_digits_are_replaced_in_every_text(spark):
    # Addresses invented for the test.
    alone, beside = renewed(spark, ["ping 8.8.8.8", "ping 8.8.8.8 in 2024"])
    assert "8.8.8.8" not in alone and beside == f"{alone} in 2024"


def test_ibans_end_where_their_country_says(spark):
    # Example accounts; the one of the unlisted country ZZ is made up.
    account, unlisted = "ES9121000418450200051332", f"ZZ{98 - int('1234567890123456' + '353500') % 97:02d} 1234 5678 9012 3456"
    spaced = "ES91 2100 0418 4502 0005 1332"
    new = renewed(spark, [account, f"{account} EUR", f"{spaced} BIC", f"{spaced} 2024-02-29", f"{unlisted} EUR", unlisted,
                          "FR14 20041 01005 0500013M026 06", "ES91 2100 0418 4502 0005 1333 EUR"])
    assert new[0] != account and new[1] == f"{new[0]} EUR"
    assert new[2].endswith(" BIC") and new[2][:-4].replace(" ", "") == new[0] and re.fullmatch(r"(\S{4} ){6}BIC", new[2])
    assert new[3].startswith(new[2][:-4]) and not new[3].endswith("2024-02-29")
    assert new[4] == f"{new[5]} EUR" and new[5] != unlisted
    assert re.fullmatch(r"FR\d\d \d{5} \d{5} \d{7}[A-Z]\d{3} \d\d", new[6]) and "20041" not in new[6]
    assert new[7] == "ES91 2100 0418 4502 0005 1333 EUR"


def test_values_are_found_in_every_usual_layout(spark):
    # Numbers and dates invented for the test, each line one value in several layouts.
    same = [["3/7/2024", "03/07/2024", "2024-07-03", "3.7.2024", "3-7-2024", "2024/7/3"],
            ["3782 822463 10005", "378282246310005", "3782-822463-10005"],
            ["4111 1111 1111 1111", "4111.1111.1111.1111", "4111\u00a01111\u00a01111\u00a01111"],
            ["+33 1 23 45 67 89", "+33123456789", "+33 (0)1 23 45 67 89", "+33.1.23.45.67.89"],
            ["+1 (743) 555-3824", "+17435553824", "+1 743 555 3824"]]
    flat = [v for values in same for v in values]
    new = dict(zip(flat, renewed(spark, flat)))
    for values in same:
        assert all(new[v] != v and re.sub(r"\d", "", new[v]) == re.sub(r"\d", "", v) for v in values), new
        parts = [sorted(int(p) for p in re.findall(r"\d+", new[v])) if values is same[0] else re.sub(r"\D", "", new[v].replace("(0)", ""))
                 for v in values]
        assert all(p == parts[0] for p in parts), new
    card, phone, date = "4111 1111 1111 1111", "+33 1 23 45 67 89", "2024-07-03"
    rows = renewed(spark, [f"{card} 123", f"{card} {date}", f"{phone} {date}", "31/2/2024 and 3782 822463 10006"])
    assert rows == [f"{new[card]} 123", f"{new[card]} {new[date]}", f"{new[phone]} {new[date]}", "31/2/2024 and 3782 822463 10006"]
