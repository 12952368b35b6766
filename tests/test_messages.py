"""Round-trip tests for messages, topics and the CSV archive. Malformed inputs are synthetic."""

import json
import random
import shutil
from math import inf, nan
from unittest.mock import MagicMock, patch

from pyspark.sql import functions as F

from emberquake.hazards import FIRE, QUAKE
from emberquake.sources.archive import read_archive, read_rows
from emberquake.sources.messages import check_messages, decode_messages, encode_messages
from emberquake.sources.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_rows,
    to_kafka_rows,
)
from tests.awkward_tables import MALFORMED_VALUES
from tests.samples import (
    time_after_noon,
    make_fire_message,
    make_topic_message,
    make_quake_row,
    make_quake_message,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_explain_plan,
    collect_sorted_rows,
    make_table_df,
)


def make_special_char_strings(alphabet, count=400):
    """Generate random strings from ``alphabet`` to exercise JSON and CSV escaping."""
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


def make_special_char_quakes(alphabet):
    return [
        make_quake_row(
            text,
            place=text,
            status=text,
            depth=i / 7,
            event_time=time_after_noon(microseconds=i),
        )
        for i, text in enumerate(make_special_char_strings(alphabet))
    ]


def test_encode_decode_round_trip(spark, tmp_path):
    records_df = make_table_df(
        spark, "quake_archive", make_special_char_quakes('a"\\,\n\r\t {}é😀')
    )
    topic = FolderTopic(spark, QUAKE.topic, str(tmp_path))
    topic.publish(encode_messages(records_df, QUAKE, "id"), 0)
    decoded_df = decode_messages(topic.read(), QUAKE)
    assert_same_table(
        decoded_df.select(*QUAKE.fields), records_df.select(*QUAKE.fields)
    )


def test_encoding_serializes_every_field_under_its_json_name(spark):
    records_df = make_table_df(
        spark, "quake_archive", [{"id": "é", "magnitude": nan, "mag_type": "ml"}]
    )
    key, value, _ = encode_messages(records_df, QUAKE, "id").first()
    null_fields = dict.fromkeys(QUAKE.message_schema.names)
    assert (key, json.loads(value)) == (
        "é".encode(),
        null_fields | {"id": "é", "magType": "ml"},
    )
    assert len(null_fields) == 15 and {"time", "type"} <= null_fields.keys()


def test_only_single_complete_json_object_is_well_formed(spark):
    payloads = [
        *MALFORMED_VALUES,
        "{}{}",
        "{},{}",
        "{}]}",
        '{"id": "a",}',
        '"{}"',
        ' {"id": "a"}\n',
    ]
    messages = [
        make_topic_message(QUAKE.topic, offset, None, payload)
        for offset, payload in enumerate(payloads)
    ]
    decoded_df = decode_messages(
        make_table_df(spark, "topic_messages", messages), QUAKE
    )
    accepted = collect_sorted_rows(
        decoded_df.filter("well_formed OR id IS NOT NULL").select("msg_value")
    )
    assert accepted == [(b' {"id": "a"}\n',), (b"{}",)]


def test_json_injection_into_parser_envelope_is_rejected(spark):
    alert = '{"id": "a", "magnitude": 9}'
    suffixes = [
        '],"x":[1',
        ',{}],"x":[1',
        '],"items":[' + alert,
        ",{}]}",
        ',{"x":[1',
        '],"x":["',
    ]
    payloads = [
        prefix + suffix
        for prefix in (alert, '{"magnitude": "high"}')
        for suffix in suffixes
    ]
    messages = [
        make_topic_message(QUAKE.topic, offset, None, payload)
        for offset, payload in enumerate(payloads)
    ]
    messages = make_table_df(spark, "topic_messages", messages)
    assert (
        collect_sorted_rows(check_messages(messages, QUAKE).select("reason"))
        == [("malformed",)] * 12
    )
    assert collect_sorted_rows(QUAKE.alerts(decode_messages(messages, QUAKE))) == []


def test_time_type_check_accepts_any_json_number(spark):
    times = [
        1706616000000,
        1706616000000.0,
        0.5,
        1e30,
        nan,
        None,
        "1706616000000",
        True,
        {},
    ]
    messages = [
        make_quake_message(offset, "a", time=time) for offset, time in enumerate(times)
    ]
    decoded_df = decode_messages(
        make_table_df(spark, "topic_messages", messages), QUAKE
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(decoded_df["msg_offset", "time_ms", "mistyped"])
    ] == [
        *[(1706616000000, False)] * 2,
        *[(None, False)] * 4,
        *[(None, True)] * 3,
    ]


def test_parses_timestamps_without_seconds(spark):
    timestamps = [
        "2024-01-30T12:00+00:00",
        "2024-01-30T12:00Z",
        "2024-01-30T13:30+0130",
    ]
    messages = [
        make_quake_message(offset, "a", time_str=timestamp)
        for offset, timestamp in enumerate(timestamps)
    ]
    decoded_df = decode_messages(
        make_table_df(spark, "topic_messages", messages), QUAKE
    )
    assert (
        collect_sorted_rows(decoded_df.select("event_time"))
        == [(time_after_noon(),)] * 3
    )


def test_non_numeric_value_nulls_only_affected_field(spark):
    values = [nan, inf, "NaN", "hot", [1], 7]
    messages = [
        make_fire_message(offset, brightness=value)
        for offset, value in enumerate(values)
    ]
    decoded_df = decode_messages(make_table_df(spark, "topic_messages", messages), FIRE)
    assert_same_rows(
        collect_sorted_rows(decoded_df.select("brightness", "mistyped", "acq_time")),
        [
            (nan, False, "130"),
            (inf, False, "130"),
            (7.0, False, "130"),
            *[(None, True, "130")] * 3,
        ],
    )


def test_dead_letters_get_first_matching_rejection_reason(spark):
    messages = [
        make_topic_message(QUAKE.topic, 0, "a", None),
        make_topic_message(QUAKE.topic, 1, "a", ""),
        make_quake_message(2, "a", latitude="north"),
        make_quake_message(3, "a", latitude=nan, time_str=None),
        make_quake_message(4, "a", time_str="today"),
        make_quake_message(5, "a", unknown_field=1),
    ]
    checked_df = check_messages(make_table_df(spark, "topic_messages", messages), QUAKE)
    reasons = [
        reason
        for _, reason in collect_sorted_rows(checked_df.select("msg_offset", "reason"))
    ]
    assert reasons == [
        None,
        "malformed",
        "mistyped",
        "no_coordinates",
        "no_event_time",
        None,
    ]


def test_filters_do_not_duplicate_json_parsing(spark, tables_of):
    messages_df = spark.read.parquet(f"{tables_of('awkward')}/topic_messages.parquet")
    decoded_df = decode_messages(messages_df, QUAKE)
    filtered_df = decoded_df.filter(
        "magnitude > 1 AND depth < 9 AND event_time IS NOT NULL"
    )
    assert get_explain_plan(filtered_df).count("from_json") == get_explain_plan(
        decoded_df
    ).count("from_json")


def test_folder_topic_ignores_replayed_batch_and_assigns_increasing_offsets(
    spark, tmp_path
):
    topic = FolderTopic(spark, QUAKE.topic, str(tmp_path))
    for batch_id, quake_id in [(0, "a"), (1, "b"), (1, "again")]:
        records_df = make_table_df(spark, "quake_archive", [make_quake_row(quake_id)])
        topic.publish(encode_messages(records_df, QUAKE, "id"), batch_id)
    assert [
        key
        for _, key in collect_sorted_rows(topic.read().select("msg_offset", "msg_key"))
    ] == [b"a", b"b"]


def test_kafka_rows_match_connector_schema(spark):
    records_df = make_table_df(spark, "quake_archive", [make_quake_row("a")])
    outgoing_df = to_kafka_rows(
        encode_messages(records_df, QUAKE, "id", headers=["depth"])
    )
    assert outgoing_df.schema.simpleString() == (
        "struct<key:binary,value:binary,headers:array<struct<key:string,value:binary>>>"
    )
    metadata_columns = {
        "partition": F.lit(1),
        "offset": F.lit(2**40),
        "timestamp": F.lit(time_after_noon()),
    }
    incoming_df = from_kafka_rows(
        outgoing_df.withColumns({"topic": F.lit(QUAKE.topic), **metadata_columns})
    )
    assert incoming_df.dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes
    assert collect_sorted_rows(decode_messages(incoming_df, QUAKE).select("id")) == [
        ("a",)
    ]


def test_kafka_options_are_passed_to_reader_and_writer(spark):
    mock_spark = MagicMock()
    custom_options = {"kafka.linger.ms": "5", "startingOffsets": "earliest"}
    topic = KafkaTopic(
        mock_spark, QUAKE.topic, "broker.example.org:9092", custom_options
    )
    messages_df = encode_messages(
        make_table_df(spark, "quake_archive", [make_quake_row("a")]), QUAKE, "id"
    )
    with patch.object(type(messages_df), "write", MagicMock()) as mock_writer:
        topic.publish(messages_df, 0)
    topic.read_stream()

    shared_options = custom_options | {
        "kafka.bootstrap.servers": "broker.example.org:9092"
    }
    for reader_or_writer, options in (
        (mock_writer, {"topic": "earthquakes", "kafka.batch.size": "32768"}),
        (
            mock_spark.readStream,
            {"subscribe": "earthquakes", "maxOffsetsPerTrigger": "10000000"},
        ),
    ):
        reader_or_writer.format.assert_called_once_with("kafka")
        reader_or_writer.format().options.assert_called_once_with(
            **shared_options, **options
        )
    mock_writer.format().options().save.assert_called_once()


def test_missing_archive_reads_as_empty(spark, tmp_path):
    assert read_archive(spark, FIRE, str(tmp_path)).count() == 0
    assert read_rows(spark, FIRE, str(tmp_path)).count() == 0
