"""The parsers, on responses that are made up for the test and mostly damaged on purpose."""

import json
from datetime import UTC, datetime

from pollbook.plans.ingest import queries
from pollbook.sources import captures, libraries, listings, repositories
from pollbook.sources.fleet import (
    UNKNOWN_ERROR_MESSAGE,
    check_envelopes,
    flatten_instances,
    parse_instance_lists,
)
from pollbook.sources.landing import land_captures, read_landing
from tests import brute_force
from tests.building import (
    NOW,
    make_arrow_table,
    article,
    at,
    make_capture,
    completion,
    detail,
    make_fleet_capture,
    game,
    write_input_tables,
    make_library_capture,
    make_instance,
    date_at,
    page,
    readme,
    collect_sorted,
    table,
)
from tests.comparing import assert_same_rows, connect_duckdb


def parse_and_check_cases(spark, table_name, parser, cases):
    """Parse the captures with each one duplicated, check their reject reasons, and return the accepted rows in order."""
    rows = [{**row, "capture_id": i} for i, (row, _) in enumerate(cases)]
    parsed_df = parser(table(spark, table_name, rows * 2))
    results = sorted(parsed_df.toArrow().to_pylist(), key=lambda row: row["capture_id"])
    assert [row["reject_reason"] for row in results] == [reason for _, reason in cases]
    assert [row["body"] for row in results] == [
        row["body"] if reason else None for row, reason in cases
    ]
    return [row for row in results if row["reject_reason"] is None]


def with_response(row, body, status=200):
    return {**row, "body": body, "http_status": status}


def test_parse_pages_accepts_or_rejects_entire_page(spark):
    valid_article = article("acme/good")
    cases = [
        (
            page(
                0,
                NOW,
                article(
                    "/acme/a",
                    "\n 12,345\xa0",
                    "678",
                    "1,024 stars today",
                    " C&#43;&#43; ",
                ),
            ),
            None,
        ),
        (
            page(
                0,
                NOW,
                article("acme/b", gain="1.2k stars", language=""),
                article("acme/c", gain="none"),
            ),
            None,
        ),
        ({**page(0, NOW, valid_article), "http_status": 500}, None),
        (page(0, NOW), "no_entries"),
        (
            page(0, NOW, f"<!-- {valid_article} --><script>{valid_article}</script>"),
            "no_entries",
        ),
        (with_response(page(0, NOW), None, None), "no_response"),
        (
            page(0, NOW, valid_article, valid_article.replace("h2", "h3")),
            "missing_name",
        ),
        (page(0, NOW, valid_article, article("")), "missing_name"),
        (
            page(0, NOW, valid_article, article("acme/d", stars="1.2k")),
            "unreadable_count",
        ),
        (page(0, NOW, article("acme/d", forks=2**63)), "unreadable_count"),
        (page(0, NOW, article("acme/d", gain="many, 5 today")), "unreadable_count"),
        (
            page(0, NOW, valid_article.replace("Link Link--muted", "Link--muted", 1)),
            "unreadable_count",
        ),
    ]
    accepted = parse_and_check_cases(
        spark, "listing_captures", listings.parse_pages, cases
    )
    assert [
        tuple(entry.values()) for row in accepted[:2] for entry in row["entries"]
    ] == [
        (1, "acme/a", "C++", 12345, 678, 1024),
        (1, "acme/b", "", 10, 2, 1),
        (2, "acme/c", "Go", 10, 2, 0),
    ]


def test_extract_listing_matches_reference_parser(spark, sample):
    pages = (
        connect_duckdb(sample(0.01))
        .sql("FROM listing_captures")
        .to_arrow_table()
        .to_pylist()
    )
    result_df = queries.extract_listing(spark, sample(0.01))
    assert_same_rows(
        result_df,
        make_arrow_table("observations", brute_force.sightings(pages)).drop_columns(
            "landed_at"
        ),
    )


def test_parse_owned_games_validates_required_keys_and_types(spark):
    game_without_icon = {
        key: value for key, value in game(1).items() if key != "img_icon_url"
    }
    empty_capture = make_library_capture(0, 1, NOW)
    cases = [
        (
            make_library_capture(
                0, 1, NOW, game(2**63 - 1, 5, name=" 🎲" + "x" * 253, extra={"name": 1})
            ),
            None,
        ),
        (make_library_capture(0, 1, NOW, dict.fromkeys(game(1))), None),
        (empty_capture, None),
        (with_response(empty_capture, '{"response": {}}'), "no_game_list"),
        (with_response(empty_capture, '{"response": {"games": {}}}'), "no_game_list"),
        (with_response(empty_capture, '{"response": {"games": "[]"}}'), "no_game_list"),
        (with_response(empty_capture, empty_capture["body"] + "]"), "not_json"),
        (with_response(empty_capture, empty_capture["body"][:-1]), "not_json"),
        (make_library_capture(0, 1, NOW, game(1), game_without_icon), "missing_key"),
        (make_library_capture(0, 1, NOW, None), "missing_key"),
        (make_library_capture(0, 1, NOW, 7), "missing_key"),
        (make_library_capture(0, 1, NOW, game("1")), "wrong_type"),
        (make_library_capture(0, 1, NOW, game(1, 5.0)), "wrong_type"),
        (make_library_capture(0, 1, NOW, game(1, True)), "wrong_type"),
        (make_library_capture(0, 1, NOW, game(2**63)), "wrong_type"),
        (make_library_capture(0, 1, NOW, game(1, name=5)), "wrong_type"),
        (make_library_capture(0, 1, NOW, game(None, name="x" * 256)), "overlong_text"),
    ]
    populated_row, null_fields_row, empty_row = parse_and_check_cases(
        spark, "library_captures", libraries.parse_owned_games, cases
    )
    assert list(populated_row["games"][0].values()) == [
        str(2**63 - 1),
        " 🎲" + "x" * 253,
        "",
        5,
        5,
        0,
        0,
        0,
    ]
    assert set(null_fields_row["games"][0].values()) == {None}
    assert empty_row["games"] == []


def test_flatten_recent_games_preserves_all_fields(spark):
    mixed_types_json = (
        '{"N": 1, "n": "x", "n": "\\u661f", "f": 1.5, "t": true, "z": null}'
    )
    body = '{"a": {"b": [3, ' + mixed_types_json + ', null, {"o": {"k": [1]}}]}}'
    rows = [
        make_capture(i, text, endpoint="recent", owner_id=1)
        for i, text in enumerate([body, "{", None])
    ]
    fields_df = libraries.flatten_recent_games(
        table(spark, "library_captures", rows * 2), "a.b"
    )
    assert collect_sorted(fields_df.drop("capture_id", "owner_id")) == [
        (1, "N", "number", None, 1.0, "1"),
        (1, "f", "number", None, 1.5, "1.5"),
        (1, "n", "string", "星", None, '"星"'),
        (1, "t", "boolean", "true", None, "true"),
        (1, "z", "null", None, None, "null"),
        (3, "o", "object", None, None, '{"k":[1]}'),
    ]


def test_parse_instance_lists_requires_success_code_and_valid_stop_times(spark):
    stop_times = [
        "2024-01-01T08:00:00+08:00",
        "2024-01-01T00:00:00Z",
        "2023-12-31T19:00-0500",
        "2024-01-01T01:00:00,0+01",
    ]
    empty_capture = make_fleet_capture(0, 1, NOW)
    cases = [
        (
            make_fleet_capture(
                0, 1, NOW, *(make_instance("m", stop_time) for stop_time in stop_times)
            ),
            None,
        ),
        (
            make_fleet_capture(
                0, 1, NOW, make_instance("m", "never", status=None, valid=False)
            ),
            None,
        ),
        (empty_capture, None),
        ({**empty_capture, "http_status": 503}, "http_error"),
        ({**empty_capture, "http_status": None}, "no_response"),
        (
            with_response(empty_capture, '{"code": "success", "data": {"list": []}}'),
            "service_error",
        ),
        (
            with_response(empty_capture, '{"code": "Success", "data": {"list": null}}'),
            "no_instance_list",
        ),
        (make_fleet_capture(0, 1, NOW, make_instance(5, NOW)), "bad_uuid"),
        (make_fleet_capture(0, 1, NOW, None), "bad_uuid"),
        (
            make_fleet_capture(0, 1, NOW, make_instance("m", NOW, status=1)),
            "bad_status",
        ),
        (
            make_fleet_capture(
                0, 1, NOW, {"uuid": "m", "stopped_at": {"Valid": False}}
            ),
            "bad_status",
        ),
        (
            make_fleet_capture(
                0, 1, NOW, {"uuid": "m", "status": "", "stopped_at": {"valid": False}}
            ),
            "bad_stop_time",
        ),
        (
            make_fleet_capture(0, 1, NOW, make_instance("m", NOW, valid="true")),
            "bad_stop_time",
        ),
        (
            make_fleet_capture(0, 1, NOW, make_instance("m", "2024-01-01T08:00:00")),
            "bad_stop_time",
        ),
        (
            make_fleet_capture(0, 1, NOW, make_instance("m", "2024-02-30T08:00:00Z")),
            "bad_stop_time",
        ),
    ]
    tz_aware_row, null_stop_time_row, _ = parse_and_check_cases(
        spark, "fleet_captures", parse_instance_lists, cases
    )
    assert {instance["stopped_time"] for instance in tz_aware_row["instances"]} == {
        datetime(2024, 1, 1, tzinfo=UTC)
    }
    assert list(null_stop_time_row["instances"][0].values()) == ["m", None, False, None]


def test_flatten_instances_preserves_list_position(spark):
    captures_df = table(
        spark,
        "fleet_captures",
        [
            make_fleet_capture(
                1, 1, NOW, make_instance("b", NOW), make_instance("a", NOW)
            )
        ],
    )
    assert collect_sorted(
        flatten_instances(parse_instance_lists(captures_df)), "pos", "instance_uuid"
    ) == [(0, "b"), (1, "a")]


def test_check_envelopes_reports_service_error_message(spark):
    cases = [
        (200, {"code": "Success", "msg": "fine"}, True, None),
        (503, {"code": "Success", "msg": ""}, False, ""),
        (200, {"code": "Denied", "msg": "Sign in again"}, False, "Sign in again"),
        (200, {"msg": 5}, False, UNKNOWN_ERROR_MESSAGE),
        (200, [{"code": "Success"}], False, UNKNOWN_ERROR_MESSAGE),
        (None, None, False, UNKNOWN_ERROR_MESSAGE),
    ]
    rows = [
        make_capture(i, body, status=status)
        for i, (status, body, *_) in enumerate(cases)
    ]
    checked_df = check_envelopes(table(spark, "fleet_captures", rows))
    assert collect_sorted(checked_df, "capture_id", "passed", "error_message") == [
        (i, *case[2:]) for i, case in enumerate(cases)
    ]


def test_parse_details_enforces_strict_types(spark):
    text_fields = {"license": {"name": "Open"}, "description": " ", "homepage": ""}
    cases = [
        (detail(0, "a", forks_count=6, stargazers_count=7, **text_fields), None),
        (detail(0, "a", license={}, homepage=None, notice={"message": "nested"}), None),
        (with_response(detail(0, "a"), "<html>", 404), "gone"),
        ({**detail(0, "a"), "http_status": 202}, "http_error"),
        (detail(0, "a", message=None), "service_error"),
        (detail(0, "a", pushed_at=None), "bad_time"),
        (detail(0, "a", pushed_at="2024-02-30T10:00:00Z"), "bad_time"),
        (detail(0, "a", created_at="2024-01-01T00:00:00+00:00"), "bad_time"),
        (detail(0, "a", created_at="2024-01-01T00:00:00Z\n"), "bad_time"),
        (detail(0, "a", forks_count="6"), "wrong_type"),
        (detail(0, "a", license="Open"), "wrong_type"),
        (detail(0, "a", license={"name": 1}), "wrong_type"),
        (detail(0, "a", description="x" * 1001), "overlong_text"),
    ]
    accepted = parse_and_check_cases(
        spark, "repo_captures", repositories.parse_details, cases
    )
    assert [
        [row[column] for column in repositories.DETAIL_COLUMNS] for row in accepted
    ] == [
        [6, 7, "Open", 1704153600, 1704067200, " ", ""],
        [None, None, None, 1704153600, 1704067200, None, None],
    ]


def test_only_legacy_rule_classifies_rate_limit_as_deletion(spark):
    cases = [
        (200, '{"note": "message"}', "ok", "ok"),
        (403, '{"message": "Slow down"}', "retry", "gone"),
        (200, '{"message": null}', "retry", "gone"),
        (410, "<html>", "gone", "retry"),
        (500, "{}", "retry", "ok"),
        (None, None, "retry", "retry"),
    ]
    rows = [
        with_response(detail(i, "a"), body, status)
        for i, (status, body, *_) in enumerate(cases)
    ]
    classified_df = repositories.classify_details(table(spark, "repo_captures", rows))
    assert collect_sorted(classified_df, "capture_id", "outcome", "outcome_compat") == [
        (i, *case[2:]) for i, case in enumerate(cases)
    ]


def test_parse_documents_decodes_losslessly_and_rejects_invalid_encoding(spark):
    texts = ["\ufeff# 星 🧭\r\n" * 20_000, "", "\x00 \ufffd"]

    def make_readme_capture(content):
        return with_response(readme(0, "a", ""), json.dumps({"content": content}))

    cases = [
        *((readme(0, "a", text), None) for text in texts),
        (make_readme_capture("aG\u3000Vs\r\nbG8=\n"), None),
        (make_readme_capture(None), "no_content"),
        (make_readme_capture(1234), "no_content"),
        (make_readme_capture("aGVsbG8"), "bad_base64"),
        (make_readme_capture("aGVs_G8="), "bad_base64"),
        (make_readme_capture("aA==aA=="), "bad_base64"),
        (make_readme_capture("/w=="), "bad_utf8"),
        (make_readme_capture("7aCA"), "bad_utf8"),
    ]
    accepted = parse_and_check_cases(
        spark, "repo_captures", repositories.parse_documents, cases
    )
    assert [row["readme"] for row in accepted] == [*texts, "hello"]


def test_parse_completions_returns_trimmed_first_choice(spark):
    cases = [
        (completion(0, "a", "\u3000\n 摘要  text\xa0\r\n"), None),
        (completion(0, "a", " \n"), None),
        (completion(0, "a", None), "no_content"),
        (completion(0, "a", ["text"]), "no_content"),
        (with_response(completion(0, "a", ""), '{"choices": []}'), "no_content"),
        ({**completion(0, "a", "text"), "http_status": 500}, "http_error"),
    ]
    accepted = parse_and_check_cases(
        spark, "repo_captures", repositories.parse_completions, cases
    )
    assert [row["ai_summary"] for row in accepted] == ["摘要  text", ""]


def test_validate_captures_requires_single_json_object(spark):
    reason_by_body = {
        " {} \n": None,
        '{"a": 1, "a": 2}': None,
        '{"unused": []}': None,
        "": "empty_body",
    }
    reason_by_body |= dict.fromkeys(
        ["{}{}", "{},{}", "{} x", "[{}]", "null", '"{}"', "{'a': 1}", '{"a": 1,}', " "],
        "not_json",
    )
    rows = [
        with_response(detail(i, "a"), body) for i, body in enumerate(reason_by_body)
    ]
    tables = {
        "repo_captures": table(spark, "repo_captures", rows),
        "listing_captures": table(spark, "listing_captures", [page(0, NOW)]),
    }
    validated_df = captures.validate_captures(captures.union_captures(tables))
    reasons = [
        reason
        for *_, reason in collect_sorted(
            validated_df, "table_name", "capture_id", "reject_reason"
        )
    ]
    assert reasons == [None, *reason_by_body.values()]


def test_landing_directory_round_trips_captures(spark, tmp_path):
    bodies = ['line\nbreak\r "quoted" \\ \u2028 🧭 \x00', "", None]
    rows = [
        with_response(make_fleet_capture(i, 7, NOW.replace(microsecond=123456)), body)
        for i, body in enumerate(bodies)
    ]
    captures_df = captures.union_captures(
        {"fleet_captures": table(spark, "fleet_captures", rows * 2)}
    ).drop("table_name")
    land_captures(captures_df, str(tmp_path))
    (tmp_path / "source=instances/landed_date=2024-03-14/damaged.json").write_text(
        '{"capture_id": 1, "bo\n{}\n'
    )

    landed_df = read_landing(spark, str(tmp_path))
    assert_same_rows(
        landed_df.where("reject_reason IS NULL").select(captures_df.columns),
        captures_df,
    )
    assert collect_sorted(
        landed_df.where("reject_reason IS NOT NULL"), "reject_reason", "unreadable_line"
    ) == [
        ("not_a_capture", None),
        ("unreadable_line", '{"capture_id": 1, "bo'),
    ]


def test_read_landing_supports_streaming(spark, tmp_path):
    captures_df = captures.union_captures(
        {"repo_captures": table(spark, "repo_captures", [detail(1, "a/b")])}
    )
    land_captures(captures_df, str(tmp_path / "landing"))
    writer = read_landing(
        spark, str(tmp_path / "landing"), stream=True
    ).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "read"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    streamed_df = spark.read.parquet(str(tmp_path / "read"))
    assert collect_sorted(streamed_df, "source", "request_key", "reject_reason") == [
        ("detail", "a/b", None)
    ]


def test_reject_summary_counts_by_source_day_and_reason(spark, tmp_path):
    pages = [
        page(1, at(1), article("a/b")),
        page(2, at(1)),
        page(2, at(1)),
        page(3, at(2)),
    ]
    responses = [detail(1, "a", at(1), pushed_at=None), readme(2, "a", "fine")]
    input_dir = write_input_tables(
        tmp_path,
        listing_captures=pages,
        repo_captures=responses,
        library_captures=[],
        fleet_captures=[],
    )
    assert collect_sorted(queries.reject_summary(spark, input_dir)) == [
        ("detail", date_at(1), "bad_time", 1, 1.0),
        ("listing", date_at(1), "no_entries", 1, 0.5),
        ("listing", date_at(2), "no_entries", 1, 1.0),
    ]


def test_adversarial_values_do_not_fail_batch(spark, tmp_path):
    adversarial_values = [
        "[" * 980 + "]" * 980,
        '{"a":' * 980 + "1" + "}" * 980,
        "[" * 100_000,
        "9" * 5000,
        "0." + "0" * 50 + "1",
        "1" + "0" * 37,
        "1e999",
        '"\\ud800"',
        '"\\u0000"',
        '{"": 1, "a.b": [1, "x", {"A": 1, "a": 2}, {"a": 1.5}]}',
        '"+999999-01-01T00:00:00Z"',
    ]

    def make_variants(*rows):
        row_body_pairs = [
            (row, row["body"].replace('"?"', value))
            for row in rows
            for value in adversarial_values
        ]
        return [
            row | {"capture_id": i, "body": body}
            for i, (row, body) in enumerate(row_body_pairs)
        ]

    library_capture = make_library_capture(0, 1, NOW, game("?", "?", name="?"))
    input_dir = write_input_tables(
        tmp_path,
        listing_captures=[
            page(1, NOW, article("a/&#0;&#xD800;", language=f"&#{'9' * 5000};"))
        ],
        library_captures=make_variants(
            library_capture, library_capture | {"endpoint": "recent"}
        ),
        fleet_captures=make_variants(
            make_fleet_capture(0, 1, NOW, make_instance("m", "?", status="?")),
            make_fleet_capture(0, 1, NOW, "?"),
        ),
        repo_captures=make_variants(
            detail(0, "a", license="?", forks_count="?"),
            detail(0, "a", pushed_at="?"),
            completion(0, "a", "?"),
        ),
    )
    assert queries.reject_summary(spark, input_dir).toArrow().num_rows > 0
    assert queries.flatten_recent_games(spark, input_dir).toArrow().num_rows > 0
    assert queries.quarantine_captures(spark, input_dir).count() == 1 + 7 * len(
        adversarial_values
    )


def test_decodes_16_mb_readme_without_truncation(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, repo_captures=[readme(1, "a/b", "word " * 3_200_000)]
    )
    assert collect_sorted(queries.decode_documents(spark, input_dir), "n_chars") == [
        (16_000_000,)
    ]


def test_envelope_parsing_rejects_spoofed_end_marker_and_handles_deep_nesting(
    spark, tmp_path
):
    nested_json = "[" * 5000 + "]" * 5000
    bodies = [
        '{"code":"Success"},"pollbook: end of body"] junk',
        '{"code":"Success"},{"end":""}] junk',
        f'{{"code":"Success","ignored":{nested_json}}}',
        f'{{"ignored":{nested_json},"code":"Busy","msg":"later"}}',
    ]
    rows = [
        with_response(make_fleet_capture(i, 1, NOW), body)
        for i, body in enumerate(bodies)
    ]
    checked_df = queries.check_envelopes(
        spark, write_input_tables(tmp_path, fleet_captures=rows)
    )
    assert [row[3:] for row in collect_sorted(checked_df)] == [
        (False, UNKNOWN_ERROR_MESSAGE)
    ] * 2 + [(True, None), (False, "later")]
    parsed_df = parse_instance_lists(table(spark, "fleet_captures", rows))
    reasons = [
        reason for _, reason in collect_sorted(parsed_df, "capture_id", "reject_reason")
    ]
    assert reasons == ["not_json"] * 2 + ["no_instance_list", "service_error"]


def test_decode_documents_ignores_deeply_nested_sibling_fields(spark, tmp_path):
    nested_json = '{"é]\\"}":[' * 3000 + "]}" * 3000
    body = (
        readme(1, "a/b", "text")["body"].replace(
            "{", f'{{"before": {nested_json}, ', 1
        )[:-1]
        + f', "after": [{nested_json}]}}'
    )
    input_dir = write_input_tables(
        tmp_path, repo_captures=[with_response(readme(1, "a/b", ""), body)]
    )
    assert collect_sorted(queries.decode_documents(spark, input_dir), "readme") == [
        ("text",)
    ]


def test_oversized_character_reference_decodes_to_replacement_character(
    spark, tmp_path
):
    entry = article("a/b", language=f"&#{'9' * 5000};&#{'0' * 5000}67;")
    input_dir = write_input_tables(
        tmp_path, listing_captures=[page(1, NOW, f'<p title="&#{"9" * 5000};">', entry)]
    )
    assert collect_sorted(
        queries.extract_listing(spark, input_dir), "repository_name", "repo_language"
    ) == [("a/b", "\ufffdC")]


def test_flatten_recent_games_preserves_large_numbers_and_deeply_nested_values(
    spark, tmp_path
):
    nested_json = '{"a":' * 3000 + "[]" + "}" * 3000
    game_lists = [
        '7, {"n": 1, "\\u006e" : 1e999, "s": "a\\",]}", "z": null}',
        f'{{"deep": {nested_json}, "t": true}}',
    ]
    rows = [
        make_capture(
            i,
            f'{{"response": {{"games": [{game_list}]}}}}',
            endpoint="recent",
            owner_id=1,
        )
        for i, game_list in enumerate(game_lists)
    ]
    assert [
        row[2:]
        for row in collect_sorted(
            queries.flatten_recent_games(
                spark, write_input_tables(tmp_path, library_captures=rows)
            )
        )
    ] == [
        (1, "n", "number", None, float("inf"), "1e999"),
        (1, "s", "string", 'a",]}', None, '"a\\",]}"'),
        (1, "z", "null", None, None, "null"),
        (0, "deep", "object", None, None, nested_json),
        (0, "t", "boolean", "true", None, "true"),
    ]
