"""Reference SQL (DuckDB dialect) for the corpus-building jobs.

Each constant states, over the input tables registered as views under
their own names, what one job returns.  The test suite runs them in DuckDB
and compares the results with the Spark jobs.  ``CORPUS_CTES`` is the
shared chain from manifests and blocks to the labelled corpus.
"""

# White space as people read it: ASCII blanks plus Unicode separators.
_WS = r"[\s\x0B\x85\p{Z}]"

HONORIFIC_ALTERNATION = "|".join(
    [
        "Mr and Mrs ", "Mr & Mrs ", "Assoc Prof ", "The Hon ", "Professor", "Dame ", "Miss ", "Prof ",
        "Hon ", "Mrs ", "Sir ", "Rev ", "Mr ", "Ms ", "Dr ", "Cr ",
    ]
)


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _normalise(expr: str) -> str:
    return _trim(f"regexp_replace({_trim(expr)}, '^(?:{HONORIFIC_ALTERNATION})', '')")


KNOWN_FORMATS_SQL = "('pdf','pdf-ocr','pdf-mixed','pdf-handwritten','pdf-vector-ocr','txt','skip','')"

CORPUS_CTES = f"""
m AS (SELECT DISTINCT * FROM manifest_rows),
mkeys AS (SELECT collection, id, count(*) AS n FROM m GROUP BY collection, id),
valid AS (
  SELECT m.* FROM m JOIN mkeys USING (collection, id)
  WHERE mkeys.n = 1
    AND m.collection IN (SELECT collection FROM inquiry_catalogue)
    AND m.format IN {KNOWN_FORMATS_SQL}
),
blk AS (
  SELECT DISTINCT collection, submission_id, page, block_no, channel, image_id, text
  FROM page_blocks WHERE text IS NOT NULL
),
inrange AS (
  SELECT b.*, v.format FROM blk b JOIN valid v ON v.collection = b.collection AND v.id = b.submission_id
  WHERE b.page BETWEEN coalesce(v.page_start, 0) AND coalesce(v.page_end, 4294967296)
    AND v.format NOT IN ('skip', 'pdf-handwritten', '') AND v.submission_url <> ''
),
text_blocks AS (
  SELECT i.collection, i.submission_id, i.page, i.block_no, 0 AS chan, i.text
  FROM inrange i JOIN inquiry_catalogue c USING (collection)
  WHERE i.channel = 'text' AND i.format IN ('pdf', 'txt', 'pdf-mixed')
    AND NOT starts_with(i.text, '<image:')
    AND NOT (c.boilerplate_regex <> ''
             AND regexp_matches({_trim('i.text')}, '^(?:' || c.boilerplate_regex || ')'))
),
image_blocks AS (
  SELECT collection, submission_id, page, block_no, 1 AS chan, text FROM (
    SELECT i.*, row_number() OVER (PARTITION BY collection, submission_id, image_id
                                   ORDER BY page, block_no, text) AS rn
    FROM inrange i WHERE channel = 'image_ocr' AND format IN ('pdf-ocr', 'pdf-mixed') AND image_id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT collection, submission_id, page, block_no, 1 AS chan, text
  FROM inrange WHERE channel = 'image_ocr' AND format IN ('pdf-ocr', 'pdf-mixed') AND image_id IS NULL
),
page_ocr_blocks AS (
  SELECT collection, submission_id, page, block_no, 2 AS chan, text
  FROM inrange WHERE channel = 'page_ocr' AND format = 'pdf-vector-ocr'
),
kept AS (SELECT * FROM text_blocks UNION ALL SELECT * FROM image_blocks UNION ALL SELECT * FROM page_ocr_blocks),
texts AS (
  SELECT collection, submission_id AS id,
         string_agg(text, ' ' ORDER BY page, chan, block_no, text) AS text, count(*) AS n_blocks
  FROM kept GROUP BY collection, submission_id
),
documents AS (
  SELECT v.collection, v.id, c.name, c.context, v.submission_url AS url, v.format,
         {_trim('v.submitter')} AS author, {_normalise('v.submitter')} AS author_normalised,
         coalesce(t.text, '') AS text, CAST(coalesce(t.n_blocks, 0) AS BIGINT) AS n_blocks
  FROM valid v LEFT JOIN texts t USING (collection, id) JOIN inquiry_catalogue c USING (collection)
),
sheet AS (SELECT DISTINCT * FROM label_sheet),
sheet_dups AS (SELECT collection, submission_id FROM sheet GROUP BY collection, submission_id HAVING count(*) > 1),
clean_sheet AS (SELECT s.* FROM sheet s ANTI JOIN sheet_dups d USING (collection, submission_id)),
cells AS (
  SELECT collection, submission_id, label, i, priority FROM (
    SELECT collection, submission_id, 1 AS i, 'environmental' AS label, environmental AS priority FROM clean_sheet
    UNION ALL SELECT collection, submission_id, 2, 'regional', regional FROM clean_sheet
    UNION ALL SELECT collection, submission_id, 3, 'consumptive', consumptive FROM clean_sheet
    UNION ALL SELECT collection, submission_id, 4, 'research', research FROM clean_sheet
    UNION ALL SELECT collection, submission_id, 5, 'firstnations', firstnations FROM clean_sheet
    UNION ALL SELECT collection, submission_id, 6, 'resourcemanagers', resourcemanagers FROM clean_sheet
    UNION ALL SELECT collection, submission_id, 7, 'government', government FROM clean_sheet
    UNION ALL SELECT collection, submission_id, 8, 'commercialnon', commercialnon FROM clean_sheet
    UNION ALL SELECT collection, submission_id, 9, 'electedrep', electedrep FROM clean_sheet
  ) WHERE priority IS NOT NULL
),
cell_status AS (
  SELECT c.*, CASE
      WHEN c.priority NOT BETWEEN 1 AND 3 THEN 'out_of_range'
      WHEN EXISTS (SELECT 1 FROM cells e WHERE e.collection = c.collection AND e.submission_id = c.submission_id
                   AND e.i < c.i AND e.priority = c.priority) THEN 'repeated_priority'
      ELSE 'accepted' END AS status
  FROM cells c
),
accepted AS (
  SELECT collection, submission_id, label, CAST(priority AS INT) AS priority FROM cell_status WHERE status = 'accepted'
  UNION ALL
  SELECT collection, submission_id, 'notcategorisable', 1 FROM clean_sheet
  WHERE coalesce(environmental, regional, consumptive, research, firstnations, resourcemanagers,
                 government, commercialnon, electedrep) IS NULL
),
corpus AS (
  SELECT d.collection || ' ' || d.id AS doc_id, d.collection, d.name, d.context, a.label,
         d.author_normalised, replace(d.text, '’', '''') AS text
  FROM documents d JOIN accepted a ON a.collection = d.collection AND a.submission_id = d.id AND a.priority = 1
)
"""

NORMALISED_AUTHORS = f"""
SELECT DISTINCT submitter, {_normalise('submitter')} AS author_normalised FROM manifest_rows
"""

BUILT_DOCUMENTS = f"WITH {CORPUS_CTES} SELECT * FROM documents"

ASSEMBLED_TEXTS = f"WITH {CORPUS_CTES} SELECT collection, id, text FROM documents"

ACCEPTED_LABELS = f"WITH {CORPUS_CTES} SELECT * FROM accepted"

LABEL_CELLS = f"""
WITH {CORPUS_CTES},
all_cells AS (
  SELECT collection, submission_id, label, i, priority FROM (
    SELECT collection, submission_id, 1 AS i, 'environmental' AS label, environmental AS priority FROM sheet
    UNION ALL SELECT collection, submission_id, 2, 'regional', regional FROM sheet
    UNION ALL SELECT collection, submission_id, 3, 'consumptive', consumptive FROM sheet
    UNION ALL SELECT collection, submission_id, 4, 'research', research FROM sheet
    UNION ALL SELECT collection, submission_id, 5, 'firstnations', firstnations FROM sheet
    UNION ALL SELECT collection, submission_id, 6, 'resourcemanagers', resourcemanagers FROM sheet
    UNION ALL SELECT collection, submission_id, 7, 'government', government FROM sheet
    UNION ALL SELECT collection, submission_id, 8, 'commercialnon', commercialnon FROM sheet
    UNION ALL SELECT collection, submission_id, 9, 'electedrep', electedrep FROM sheet
  ) WHERE priority IS NOT NULL
)
SELECT collection, submission_id, label, CAST(priority AS INT) AS priority, CASE
    WHEN priority NOT BETWEEN 1 AND 3 THEN 'out_of_range'
    WHEN EXISTS (SELECT 1 FROM all_cells e WHERE e.collection = c.collection AND e.submission_id = c.submission_id
                 AND e.i < c.i AND e.priority = c.priority) THEN 'repeated_priority'
    ELSE 'accepted' END AS status
FROM all_cells c
UNION ALL
SELECT collection, submission_id, 'notcategorisable', 1, 'accepted' FROM sheet
WHERE coalesce(environmental, regional, consumptive, research, firstnations, resourcemanagers,
               government, commercialnon, electedrep) IS NULL
"""

LABELLED_CORPUS = f"WITH {CORPUS_CTES} SELECT * FROM corpus"

SUMMARY_BY_NAME_AND_LABEL = f"""
WITH {CORPUS_CTES},
counted AS (SELECT name, label, count(*) AS n FROM corpus GROUP BY name, label)
SELECT name, label, CAST(n AS BIGINT) AS n FROM counted
UNION ALL SELECT name, 'Total', CAST(sum(n) AS BIGINT) FROM counted GROUP BY name
UNION ALL SELECT 'Total', label, CAST(sum(n) AS BIGINT) FROM counted GROUP BY label
"""

PENDING_FETCHES = """
SELECT DISTINCT collection, id, submission_url, format FROM manifest_rows m
WHERE submission_url <> '' AND format <> 'skip'
  AND NOT EXISTS (SELECT 1 FROM page_blocks b WHERE b.collection = m.collection AND b.submission_id = m.id)
"""

PAGE_FILTERED_BLOCKS = """
WITH recs AS (SELECT DISTINCT * FROM manifest_rows),
single AS (SELECT collection, id FROM recs GROUP BY collection, id HAVING count(*) = 1)
SELECT b.collection, b.submission_id, b.page, b.block_no, b.channel, b.image_id, b.text
FROM page_blocks b
JOIN single s ON s.collection = b.collection AND s.id = b.submission_id
JOIN recs r ON r.collection = b.collection AND r.id = b.submission_id
WHERE b.page BETWEEN coalesce(r.page_start, 0) AND coalesce(r.page_end, 4294967296)
"""

BOILERPLATE_DECISIONS = f"""
SELECT b.collection, b.submission_id, b.page, b.block_no,
       (starts_with(b.text, '<image:')
        OR coalesce(c.boilerplate_regex <> ''
           AND regexp_matches({_trim('b.text')}, '^(?:' || c.boilerplate_regex || ')'), false)) AS dropped,
       CASE WHEN starts_with(b.text, '<image:') THEN 'image'
            WHEN coalesce(c.boilerplate_regex <> ''
                 AND regexp_matches({_trim('b.text')}, '^(?:' || c.boilerplate_regex || ')'), false) THEN 'boilerplate'
       END AS reason
FROM page_blocks b LEFT JOIN inquiry_catalogue c USING (collection)
WHERE b.channel = 'text' AND b.text IS NOT NULL
"""

FIRST_IMAGE_OCCURRENCES = f"""
WITH filtered AS ({PAGE_FILTERED_BLOCKS}),
img AS (SELECT * FROM filtered WHERE channel = 'image_ocr')
SELECT collection, submission_id, image_id, page, block_no, text FROM (
  SELECT *, row_number() OVER (PARTITION BY collection, submission_id, image_id ORDER BY page, block_no, text) AS rn
  FROM img WHERE image_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT collection, submission_id, image_id, page, block_no, text FROM img WHERE image_id IS NULL
"""

DISTINCT_MANIFEST_ROWS = """
SELECT DISTINCT collection, id, submitter, submission_url, format, attachment_urls, page_start, page_end
FROM manifest_rows
"""

_SHEET_CELLS = " UNION ALL ".join(
    f"SELECT rid, collection, submission_id, copies, {i} AS i, {c} AS priority FROM sc"
    for i, c in enumerate(
        ["environmental", "regional", "consumptive", "research", "firstnations", "resourcemanagers",
         "government", "commercialnon", "electedrep"],
        start=1,
    )
)

RULE_VIOLATIONS = f"""
WITH mc AS (SELECT *, count(*) AS copies FROM manifest_rows GROUP BY ALL),
mk AS (SELECT collection, id, count(*) AS distinct_rows, sum(copies) AS n FROM mc GROUP BY collection, id),
sc0 AS (SELECT *, count(*) AS copies FROM label_sheet GROUP BY ALL),
sc AS (SELECT *, row_number() OVER () AS rid FROM sc0),
sk AS (SELECT collection, submission_id, count(*) AS distinct_rows, sum(copies) AS n FROM sc GROUP BY 1, 2),
cells AS (SELECT * FROM ({_SHEET_CELLS}) WHERE priority IS NOT NULL),
judged AS (
  SELECT c.*, CASE
      WHEN c.priority NOT BETWEEN 1 AND 3 THEN 'out_of_range'
      WHEN EXISTS (SELECT 1 FROM cells e WHERE e.rid = c.rid AND e.i < c.i AND e.priority = c.priority)
        THEN 'repeated_priority'
      ELSE 'accepted' END AS status
  FROM cells c
),
cell_rules AS (
  SELECT DISTINCT rid, collection, submission_id, copies, status, CAST(priority AS VARCHAR) AS detail
  FROM judged WHERE status <> 'accepted'
),
cat AS (SELECT collection FROM inquiry_catalogue),
all_rules AS (
  SELECT 'duplicate_key' AS rule, 'manifest_rows' AS source_table, collection || ' ' || id AS key,
         CAST(NULL AS VARCHAR) AS detail, n FROM mk WHERE distinct_rows > 1
  UNION ALL SELECT 'repeated_row', 'manifest_rows', collection || ' ' || id, NULL, n
            FROM mk WHERE distinct_rows = 1 AND n > 1
  UNION ALL SELECT 'duplicate_key', 'label_sheet', collection || ' ' || submission_id, NULL, n
            FROM sk WHERE distinct_rows > 1
  UNION ALL SELECT 'repeated_row', 'label_sheet', collection || ' ' || submission_id, NULL, n
            FROM sk WHERE distinct_rows = 1 AND n > 1
  UNION ALL SELECT 'unknown_format', 'manifest_rows', collection || ' ' || id, format, count(*)
            FROM manifest_rows WHERE format NOT IN {KNOWN_FORMATS_SQL} GROUP BY collection, id, format
  UNION ALL SELECT 'unknown_collection', 'manifest_rows', collection || ' ' || id, collection, count(*)
            FROM manifest_rows WHERE collection NOT IN (SELECT collection FROM cat) GROUP BY collection, id
  UNION ALL SELECT 'unknown_collection', 'page_blocks', collection || ' ' || submission_id, collection, count(*)
            FROM page_blocks WHERE collection NOT IN (SELECT collection FROM cat) GROUP BY collection, submission_id
  UNION ALL SELECT 'unknown_collection', 'label_sheet', collection || ' ' || submission_id, collection, count(*)
            FROM label_sheet WHERE collection NOT IN (SELECT collection FROM cat) GROUP BY collection, submission_id
  UNION ALL SELECT 'orphan_block', 'page_blocks', collection || ' ' || submission_id, NULL, count(*)
            FROM page_blocks b
            WHERE NOT EXISTS (SELECT 1 FROM manifest_rows m WHERE m.collection = b.collection AND m.id = b.submission_id)
            GROUP BY collection, submission_id
  UNION ALL SELECT 'decode_error', 'page_blocks', collection || ' ' || submission_id, error, count(*)
            FROM page_blocks WHERE error IS NOT NULL GROUP BY collection, submission_id, error
  UNION ALL SELECT 'bad_page_range', 'manifest_rows', collection || ' ' || id,
                   concat_ws('-', CAST(page_start AS VARCHAR), CAST(page_end AS VARCHAR)), count(*)
            FROM manifest_rows WHERE page_start > page_end OR page_start < 0 OR page_end < 0
            GROUP BY collection, id, concat_ws('-', CAST(page_start AS VARCHAR), CAST(page_end AS VARCHAR))
  UNION ALL SELECT status, 'label_sheet', collection || ' ' || submission_id, detail, sum(copies)
            FROM cell_rules GROUP BY status, collection, submission_id, detail
)
SELECT rule, source_table, key, detail, CAST(n AS BIGINT) AS n FROM all_rules
"""

_LABEL_PIVOT = ",\n".join(
    f"  max(CASE WHEN a.label = '{c}' THEN a.priority END) AS {c}"
    for c in ["environmental", "regional", "consumptive", "research", "firstnations", "resourcemanagers",
              "government", "commercialnon", "electedrep", "notcategorisable"]
)

REFRESHED_LABEL_COLUMNS = f"""
WITH {CORPUS_CTES}
SELECT d.collection, d.id,
{_LABEL_PIVOT}
FROM documents d LEFT JOIN accepted a ON a.collection = d.collection AND a.submission_id = d.id
GROUP BY d.collection, d.id
"""

LABEL_SHEET_EXPORT = f"""
WITH {CORPUS_CTES},
wide AS (
  SELECT d.collection, d.id,
{_LABEL_PIVOT}
  FROM documents d LEFT JOIN accepted a ON a.collection = d.collection AND a.submission_id = d.id
  GROUP BY d.collection, d.id
)
SELECT d.collection, d.id AS submission_id,
       CASE WHEN d.format = '' THEN d.collection || '/' || d.id ELSE d.collection || '/' || d.id || '.' || d.format END
         AS filepath,
       d.url, d.author AS submitter, d.author_normalised AS submitter_normalised,
       CAST(NULL AS VARCHAR) AS submitter_canonical,
       w.environmental, w.regional, w.consumptive, w.research, w.firstnations, w.resourcemanagers,
       w.government, w.commercialnon, w.electedrep
FROM documents d JOIN wide w USING (collection, id)
"""
