"""DuckDB SQL for the parts of the corpus jobs' results that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BASE_QUALITY_SQL = rf"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words FROM documents
),
places AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
  SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
  FROM places QUALIFY len(five) = 5
),
repeats AS (SELECT doc, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc, five) > 1),
covered AS (SELECT doc, count(DISTINCT place + step) AS n FROM repeats, range(5) AS steps(step) GROUP BY doc),
lined AS (
  SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM docs
)
SELECT
  doc_id,
  len(words) AS n_words,
  length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(n, 0) AS n_repeat_words,
  n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc)
"""

UNIGRAM_SCORES_SQL = f"""
WITH RECURSIVE
-- CRC-32 of each id's digits, one bit per step.
checksums(doc_id, step, state) AS (
  SELECT DISTINCT doc_id, 0, 4294967295::BIGINT FROM documents
  UNION ALL
  SELECT doc_id, step + 1,
    xor(state >> 1, (xor(state, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
  FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)
),
folds AS (SELECT doc_id, xor(arg_max(state, step), 4294967295) % 5 = 1 AS held_out FROM checksums GROUP BY doc_id),
lowered AS (
  SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token FROM lowered JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT
  doc_id,
  held_out,
  count(*) AS n_tokens,
  count(c) AS n_known,
  n AS train_tokens,
  sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

SOURCE_TARGETS_SQL = f"""
WITH RECURSIVE
sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
  SELECT source, sum(size)::BIGINT AS source_size,
    (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
  FROM sized GROUP BY source
),
-- Each step caps the sources that are above their limit and shares the rest anew.
levels(step, level) AS (
  SELECT 0, 0::DOUBLE
  UNION ALL
  SELECT step + 1, coalesce(
    sum(if(3 * source_size < level * weight, -2, 1) * source_size)
      / sum(weight) FILTER (WHERE 3 * source_size >= level * weight),
    level
  )
  FROM levels, sources GROUP BY step, level HAVING step <= count(*)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
