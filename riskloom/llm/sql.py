"""Reference implementations of selected corpus reports in plain DuckDB SQL over `documents` and `pages`.

The queries favour clarity over performance, and the tests compare the Spark results against them.
"""

# Operates on hex-encoded text, two digits per byte. Overlapping or adjacent repeated windows are merged into spans.
REPEATED_BYTES_SQL = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, length(digits) // 2 AS n_bytes FROM documents),
strips AS (
    SELECT doc_id, base, substring(digits, 2 * base + 1, 2 * 399) AS digits
    FROM (SELECT doc_id, digits, unnest(range(0, n_bytes - 199, 200)) AS base FROM texts)
),
windows AS (
    SELECT doc_id, base + shift AS start, md5_number(substring(digits, 2 * shift + 1, 400)) AS content
    FROM (SELECT *, unnest(range(length(digits) // 2 - 199)) AS shift FROM strips)
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
gaps AS (
    SELECT doc_id, is_end, start, lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS covered
    FROM (SELECT doc_id, false AS is_end, start FROM repeated UNION ALL SELECT doc_id, true, n_bytes FROM texts)
    QUALIFY is_end OR covered IS NULL OR start > covered
),
kept AS (
    SELECT doc_id, n_bytes, is_end, start,
        substring(digits, 2 * coalesce(covered, 0) + 1, 2 * (start - coalesce(covered, 0))) AS digits
    FROM gaps JOIN texts USING (doc_id)
)
SELECT doc_id, n_bytes, (n_bytes - sum(length(digits)) // 2)::BIGINT AS n_removed,
    count(*) FILTER (NOT is_end) AS n_spans, sha256(unhex(string_agg(digits, '' ORDER BY start))) AS kept_sha256
FROM kept GROUP BY doc_id, n_bytes
"""

HOST_QUALITY_SQL = r"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_repeat_words
    FROM (SELECT * FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
        range(5) AS shifts(shift)
    GROUP BY doc_id
),
measures AS (
    SELECT doc_id, source, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS repeated,
        n_words < 10 OR 100 * repeated > 20 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 10 * n_words OR word_chars > 15 * n_words AS failed
    FROM split LEFT JOIN repeats USING (doc_id)
),
hosts AS (
    SELECT source, count(*) AS pages, count(*) FILTER (failed) AS failures, failures / pages AS rate
    FROM measures WHERE source IS NOT NULL GROUP BY source
),
prior AS (
    SELECT avg(rate) AS mean, avg(1 / pages) AS chance,
        (nullif(var_samp(rate), 0) / (mean * (1 - mean)) - chance) / nullif(1 - chance, 0) AS correlation,
        CASE WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 2), 1000) ELSE 1000 END AS strength
    FROM hosts
),
verdicts AS (SELECT source, rate, (failures + mean * strength) / (pages + strength) AS shrunk FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
    NOT base_failed AND NOT coalesce(least(shrunk, rate) > 0.5, false) AS kept,
    round(shrunk, 9) AS host_failure_rate, coalesce(least(shrunk, rate) > 0.5, false) AS host_rejected
FROM measures LEFT JOIN verdicts USING (source)
"""

TEXT_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
    FROM (SELECT doc_id, source, string_split(nullif(text, ''), chr(10)) AS pieces FROM documents)
),
trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS core FROM lines),
sites AS (SELECT source, count(*) AS pages FROM documents GROUP BY source),
boilerplate AS (
    SELECT source, core, true AS goes FROM trimmed JOIN sites USING (source) WHERE core != ''
    GROUP BY source, core, pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / pages > 0.05
),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS remaining,
        count(*) AS n_lines, count(goes) AS n_removed_lines
    FROM trimmed LEFT JOIN boilerplate USING (source, core) GROUP BY doc_id
)
SELECT doc_id, coalesce(remaining, text) AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(body) AS payload_bytes, sha1(body) AS payload_digest,
        max(page_id) OVER (PARTITION BY body) AS latest
    FROM (SELECT page_id, coalesce(html, '') AS body FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN payload_bytes >= 1000 AND page_id < latest THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN record_type = 'revisit' THEN latest END AS refers_to
FROM payloads
"""
