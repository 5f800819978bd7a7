from collections import Counter

from riskloom.llm.boilerplate import remove_boilerplate
from tests.llm.corpus import (
    bag,
    edge_case_rows,
    generate_text,
    get_python_plan_nodes,
    table,
)


def reference_remove_boilerplate(rows, ratio, min_pages):
    def strip_line(line):
        return line.strip(" \t\r\x0b\x0c")

    page_counts = Counter(host for _, _, host in rows)
    line_counts = Counter(
        (host, line)
        for _, text, host in rows
        for line in set(map(strip_line, (text or "").split("\n")))
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count >= min_pages and count / page_counts[key[0]] > ratio
    }
    for doc_id, text, host in rows:
        lines = text.split("\n") if text else []
        content_lines = [
            line
            for line in lines
            if host is None
            or not strip_line(line)
            or (host, strip_line(line)) not in boilerplate
        ]
        yield doc_id, text and "\n".join(content_lines), len(lines), len(lines) - len(
            content_lines
        )


def test_removes_lines_by_per_host_frequency_without_python_udfs(spark):
    rows = [
        (i, f"{generate_text(8, i)}\n\nfooter{' ' * (i % 2)}\r", "big")
        for i in range(85)
    ]
    rows += [
        (100 + i, f"at the ratio\n{generate_text(8, 100 + i)}\nat the ratio", "big")
        for i in range(10)
    ]
    rows += [
        (200 + i, f"rare here\n{generate_text(8, 200 + i)}\n", "big") for i in range(5)
    ]
    rows += [
        (300 + i, f"rare here\n{generate_text(8, 300 + i)}\nrare here", "small")
        for i in range(2)
    ]
    rows += [
        (310, "rare here", "small"),
        (None, "footer\nrare here", "small"),
        *[(320, "own\nrare here", "small")] * 2,
    ]
    rows += [(400 + i, "footer", None) for i in range(9)] + edge_case_rows()
    result = []
    assert (
        get_python_plan_nodes(
            spark,
            lambda: result.extend(
                remove_boilerplate(table(spark, rows), 0.1, 3).collect()
            ),
        )
        == []
    )

    assert bag(row[:4] for row in result) == bag(
        reference_remove_boilerplate(rows, 0.1, 3)
    )
    assert bag(row.document for row in result) == bag(table(spark, rows))
    removed_counts = {row.doc_id: row.n_removed_lines for row in result}
    assert [removed_counts[doc_id] for doc_id in (0, 100, 200, 300, 310, 400)] == [
        1,
        0,
        0,
        2,
        1,
        0,
    ]


def test_removes_shared_lines_from_very_long_pages(spark):
    shared_text = "\n".join(map(str, range(50_000)))
    cleaned = remove_boilerplate(
        table(spark, [(i, f"{shared_text}\nown {i}") for i in range(5)])
    )
    assert bag(cleaned.select("text", "n_removed_lines")) == bag(
        (f"own {i}", 50_000) for i in range(5)
    )
