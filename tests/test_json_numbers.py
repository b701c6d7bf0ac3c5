"""Verify that JSON numbers in raw feeds retain their precision regardless of notation."""

import json
from decimal import Decimal

from pyspark.sql.functions import isnotnull, length

from tests.support import TODAY, epoch_ms_at, create_df, collect_sorted_rows
from tillflow.functions.documents import get_field, get_field_json
from tillflow.operators.decoding import with_document
from tillflow.queries import devices, feeds

LITERALS = [
    "1e400",
    "1" + "23" * 20 + "4",
    "2.0",
    "1.10",
    "1.1",
    "1e3",
    "-0",
    "-0.0",
    "0.0000001",
    "1E-7",
    "12",
    "-5",
]


def test_routed_payload_preserves_numeric_literals(spark, inbox):
    bodies = [
        f'{{"table":"spu_info","data":{{"n":[{text} ,"{text}"],"x":{text}}}}}'
        for text in LITERALS
    ]
    inbox.deliver("cdc_event", *[{"body": body} for body in bodies])
    payloads = [
        payload
        for _, payload in collect_sorted_rows(
            feeds.cdc_route_job(spark, inbox.path), "seq", "payload"
        )
    ]
    assert payloads == [f'{{"n":[{text},"{text}"],"x":{text}}}' for text in LITERALS]


def test_quoted_and_unquoted_numbers_decode_identically(spark, inbox):
    for quote in ("", '"'):
        data = f'"id":{quote}9007199254740993e0{quote},"final_total_amount":{quote}1.23456789012345675e15{quote}'
        inbox.deliver(
            "cdc_event",
            {"body": f'{{"table":"order_info","type":"insert","data":{{{data}}}}}'},
        )
    decoded = collect_sorted_rows(
        feeds.cdc_decode_orders(spark, inbox.path),
        "id",
        "final_total_amount",
        "bad_values",
    )
    assert decoded == [(9_007_199_254_740_993, Decimal("1234567890123456.75"), 0)] * 2


def test_numeric_device_ids_are_treated_as_strings(spark, inbox):
    bodies = [
        f'{{"common":{{"mid":{text},"uid":{{"n":{text}}}}},"start":{{}},"ts":{epoch_ms_at(0)}}}'
        for text in LITERALS
    ]
    inbox.deliver("log_request", *[{"body": body} for body in bodies])
    decoded = collect_sorted_rows(
        feeds.log_decode(spark, inbox.path), "seq", "mid", "uid"
    )
    assert [row[1:] for row in decoded] == [
        (text, f'{{"n":{text}}}') for text in LITERALS
    ]
    assert collect_sorted_rows(devices.raw_logs_to_hourly_dau(spark, inbox.path))[0][
        :3
    ] == (TODAY, "12", len(LITERALS))


def test_preserves_strings_and_rejects_malformed_numbers(spark):
    texts = ['1.50, "2.0"]', "\\", '\\" 1.0,', "x" * 200_000 + '"1.0}' * 20_000]
    valid_bodies = [json.dumps({"a": text, "b": [1.5] * 20_000}) for text in texts]
    # These bodies are intentionally malformed.
    malformed_bodies = [
        "{1.5:2}",
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":.5}',
        '{"a":1.5.5}',
        '{"a":--1.0}',
        '{"a":1e}',
        '{"a":"x"1.5}',
    ]
    parsed_df = with_document(
        create_df(
            spark,
            "n int, body string",
            list(enumerate(valid_bodies + malformed_bodies)),
        )
    )
    rows = collect_sorted_rows(
        parsed_df.select(
            "n",
            isnotnull("document"),
            get_field("a").alias("a"),
            length(get_field_json("b")),
        )
    )
    assert [row[1:] for row in rows] == [(True, text, 80_001) for text in texts] + [
        (False, None, None)
    ] * len(malformed_bodies)
