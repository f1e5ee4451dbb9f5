import re

import pytest

from fieldpost.operators.templates import TemplateError, render_template
from fieldpost.plans.reports import (
    custom_template_reports,
    division_packet,
    page_template_reports,
    rep_digest,
)
from fieldpost.plans.reports.details import REP_DASH_FILL_COLUMNS, REP_TABLE_HEADINGS
from tests.support import (
    TEMPLATES,
    make_df,
    with_row_ids,
    query_duckdb,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def render(spark):
    rows = [
        (1, 3, "c", None),
        (1, 1, "<a>", 5),
        (1, 2, None, 20),
        (2, 4, "d", 1),
        (None, 5, "e", 1),
    ]
    df = make_df(
        spark, "key bigint, id bigint, name string, units bigint", rows
    ).repartition(3)

    def render_pages(template, max_rows=10):
        rendered_df = render_template(
            df, "key", "id", template, max_rows, {"logo": "<img>"}
        )
        return [
            html
            for _, _, html in collect_sorted_rows(rendered_df, "key", "part_no", "html")
        ]

    return render_pages


def test_literal_text_and_includes_are_not_escaped(render):
    assert render("td{color:red} {% include logo %}") == ["td{color:red} <img>"] * 2


def test_loops_preserve_order_escape_values_and_support_filters(render):
    template = (
        "{% for row in rows %}[{{ row.name }}]{% endfor %}"
        "{%for row in rows if row.units > 2%}{{row.units * 2}};{%endfor%}"
    )
    assert render(template) == ["[&lt;a&gt;][][c]10;40;", "[d]"]


def test_conditionals_support_nesting_and_treat_null_as_false(render):
    conditional = (
        "{% if row.units > 10 %}big"
        "{% elif row.units > 0 %}{% if row.name == 'd' %}d-{% endif %}small"
        "{% else %}?{% endif %}"
    )
    assert render("{% for row in rows %}" + conditional + " {% endfor %}") == [
        "small big ? ",
        "d-small ",
    ]


def test_aggregates_cover_entire_group_in_every_part(render):
    template = (
        "{{ upper(first.name) }} {{ sum(row.units) }}"
        "{% if count(*) > 1 %}:{% for row in rows %}{{ row.id }}{% endfor %}{% endif %}"
    )
    assert render(template, max_rows=2) == ["&lt;A&gt; 25:12", "&lt;A&gt; 25:3", "D 1"]


@pytest.mark.parametrize(
    ("template", "culprit"),
    [
        ("{% for row in rows %}{{ row.nmae }}{% endfor %}", "row.nmae"),
        ("{% for row in rows %}", "endfor"),
        ("{% endif %}", "endif"),
        ("a {{ count(row.id) } b", "not closed"),
        ("{{ row.name }}", "outside a loop"),
        ("{% for row in rows %}{{ sum(row.units) }}{% endfor %}", "inside a loop"),
        ("{% if max(row.name) %}{% endif %}", "not a test"),
        ("{% if 1 > 2 %}{{ max(row.other) }}{% endif %}", "row.other"),
        ("{% include other %}", "other"),
        (
            "{% for row in rows %}{% for row in rows %}{% endfor %}{% endfor %}",
            "for row in rows",
        ),
        ("{{ reflect('java.lang.System', 'getenv') }}", "reflect"),
        ("{{ (select 1) }}", "select"),
        ("{{ 1 /* ' */ + reflect(1) /* ' */ }}", "/*"),
    ],
)
def test_invalid_template_raises_descriptive_error(render, template, culprit):
    with pytest.raises(TemplateError, match=re.escape(culprit)):
        render(template)


def test_custom_template_can_reproduce_rep_digest(spark, any_tables, tmp_path, run):
    dash_if_null = "{% if row.X is null %}-{% endif %}"
    cell_templates = (
        ("{{ row.X }}" + dash_if_null * (column in REP_DASH_FILL_COLUMNS)).replace(
            "X", column
        )
        for column in REP_TABLE_HEADINGS
    )
    cells = "".join(f"<td>{cell_template}</td>" for cell_template in cell_templates)
    template_path = tmp_path / "page.html"
    template_path.write_text(
        "{% include html_head %}{% for row in rows %}<tr>"
        + cells
        + "</tr>{% endfor %}{% include html_tail %}"
    )
    custom_df = custom_template_reports(spark, any_tables, run, str(template_path))
    digest_df = rep_digest(spark, any_tables, run).drop("report")
    assert collect_sorted_rows(custom_df, *digest_df.columns) == collect_sorted_rows(
        digest_df
    )


def test_follow_up_message_lists_returns_per_area_manager(spark, tables, run):
    messages = custom_template_reports(spark, tables, run, audience="area").collect()
    sql = """SELECT area_mgr_code::TEXT AS code, count(*) FILTER (status = 'Return') AS n
             FROM request_lines WHERE area_mgr_email <> '0' GROUP BY ALL"""
    return_counts = {
        row["code"]: row["n"]
        for row in query_duckdb(tables, sql).to_pylist()
        if row["code"]
    }
    assert {
        message.group_key: message.html_body.count("<li>") for message in messages
    } == return_counts
    assert all(
        ("Nothing came back" in message.html_body)
        == (return_counts[message.group_key] == 0)
        for message in messages
    )


def test_dates_compare_chronologically_and_subject_depends_on_audience(
    spark, tmp_path, run
):
    staff = {
        "rep_code": 1,
        "rep_email": "r@example.com",
        "area_mgr_code": 1,
        "area_mgr_email": "m@example.com",
    }
    lines = [
        {**staff, "request_date": "2024-03-31"},
        {**staff, "request_date": "1/5/2025", "sku_name": "a\\n"},
    ]
    templates = [{**template, "title": template["report"]} for template in TEMPLATES]
    tables = write_tables(
        tmp_path / "in", request_lines=with_row_ids(lines), report_templates=templates
    )
    template_path = tmp_path / "page.html"
    template_path.write_text(
        "{{ group_key }} {{ as_of }} {{ max(row.request_date) }} {{ count_if(row.dispatch_date is null) }} "
        "{% for row in rows if row.request_date >= '2025-01-01' %}{{ row.request_date }} {{ group_key }}{% endfor %}"
        "{% for row in rows %}{% if row.sku_name != 'a\\n' %}never{% endif %}{% endfor %}"
    )
    for audience in ("rep", "area"):
        messages = collect_sorted_rows(
            custom_template_reports(spark, tables, run, str(template_path), audience),
            "subject",
            "html_body",
        )
        assert messages == [
            (f"{audience} 2025-01-31", "1 31-Jan-2025 05-Jan-2025 2 05-Jan-2025 1")
        ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_division_template_report_matches_packet_metadata_and_attaches_workbook(
    spark, awkward_tables, run, out
):
    messages_df = custom_template_reports(
        spark, awkward_tables, run, audience="division"
    )
    metadata_columns = [
        "group_key",
        "to_addr",
        "cc_addr",
        "bcc_addr",
        "subject",
        "n_rows",
        "disposition",
        "hold_reason",
    ]
    packets_df = division_packet(spark, awkward_tables, run)
    assert collect_sorted_rows(messages_df, *metadata_columns) == collect_sorted_rows(
        packets_df, *metadata_columns
    )
    summary_row_counts = {
        packet.group_key: packet.html_body.count("<tr>")
        for packet in packets_df.collect()
    }
    for message in messages_df.collect():
        assert (
            message.html_body.count("reps raised")
            == summary_row_counts[message.group_key]
        )
        assert (out / message.attachment_path).is_file()


def test_publishes_valid_page_templates_and_reports_errors_for_invalid_ones(
    spark, tables, run, out
):
    result_df = page_template_reports(spark, tables, run)
    errors = dict(
        collect_sorted_rows(result_df.filter("fault IS NOT NULL"), "page_id", "fault")
    )
    assert (
        errors.keys() == {2, 7}
        and "endfor" in errors[2]
        and "row.doctor_name" in errors[7]
    )
    assert {path.name for path in out.glob("outbox/report=*")} == {
        f"report=page_{page_id}" for page_id in (1, 4, 5)
    }
    sql = """SELECT rep_code::TEXT, coalesce(sum(quantity)::TEXT, '')
             FROM request_lines WHERE rep_code IS NOT NULL GROUP BY ALL"""
    bodies = collect_sorted_rows(
        result_df.filter("page_id = 1"), "group_key", "html_body"
    )
    units_by_rep = {
        key: re.search(r"Units in all: (.*?)\.", body)[1] for key, body in bodies
    }
    assert units_by_rep == dict(map(dict.values, query_duckdb(tables, sql).to_pylist()))
