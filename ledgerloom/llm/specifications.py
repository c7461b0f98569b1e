"""Reference implementations of the corpus queries in DuckDB SQL, for independent verification."""

CHAT_PERSPECTIVES = r"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS text
    FROM conversations),
participants AS (
    SELECT DISTINCT conv_id, speaker AS perspective FROM turns WHERE speaker != 'system'),
messages AS (
    SELECT t.*, perspective,
        '<|im_start|>'
        || CASE speaker WHEN 'system' THEN 'system' WHEN perspective THEN 'assistant'
            ELSE 'user name='
                || regexp_replace(replace(speaker, '<|im_', '<|im-'), '[\r\n]', ' ', 'g') END
        || chr(10) || replace(text, '<|im_', '<|im-') || '<|im_end|>' || chr(10) AS message,
        CASE WHEN speaker = perspective THEN length(text || '<|im_end|>') END AS trained
    FROM turns t JOIN participants p ON t.conv_id IS NOT DISTINCT FROM p.conv_id),
placed AS (
    SELECT *, sum(length(message)) OVER (
        PARTITION BY conv_id, perspective ORDER BY turn NULLS LAST, speaker, text) - 1 AS stop
    FROM messages)
SELECT conv_id, perspective, 0::BIGINT AS part, count(*)::INTEGER AS n_turns,
    string_agg(message, '' ORDER BY stop) AS text,
    string_agg((stop - trained) || '-' || stop, ',' ORDER BY stop) AS loss_spans,
    sum(trained)::BIGINT AS loss_chars
FROM placed GROUP BY conv_id, perspective
"""

URL_VERDICTS = """
WITH rules (verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path,
    arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
    coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""

# Covers only the `license_notices` columns derived from the base phrases.
BASE_LICENSE_PHRASES = r"""
WITH phrases (label, phrase) AS (VALUES
    ('cc-by', ['cc', 'by']), ('gpl', ['general', 'public', 'license']),
    ('reserved', ['all', 'rights', 'reserved'])),
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)),
places AS (
    SELECT doc_id, place, label FROM runs JOIN phrases ON run[1] = phrase[1]
    WHERE run[:len(phrase)] = phrase)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

# Covers only the `personal_data` columns that count regex matches.
PERSONAL_DATA_COUNTS = r"""
WITH matches AS (
    SELECT doc_id,
        regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS emails,
        regexp_extract_all(text, '[0-9]+(\.[0-9]+){3}') AS addresses,
        [regexp_extract_all(m, '[0-9]') FOR m IN regexp_extract_all(text, '[0-9]([ -]?[0-9])+')]
            AS cards,
        [regexp_extract_all(m, '[0-9]')
            FOR m IN regexp_extract_all(text, '\+[0-9][ ().0-9-]+[0-9]')]
            AS phones
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
SELECT doc_id, len(emails) AS n_email,
    len([a FOR a IN addresses IF list_max(split(a, '.')::DOUBLE[]) <= 255]) AS n_ip,
    len([c FOR c IN cards IF len(c) BETWEEN 14 AND 19 AND list_sum(list_transform(
        list_reverse(c)::INTEGER[], lambda d, n: if(n % 2 = 1, d, 2 * d % 10 + d // 5))) % 10 = 0])
        AS n_card,
    len([p FOR p IN phones IF len(p) BETWEEN 10 AND 15]) AS n_phone
FROM matches
"""
