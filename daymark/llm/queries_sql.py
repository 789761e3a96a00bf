"""DuckDB reference implementations of the corpus queries that can be expressed in SQL, for comparison in tests."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_PLAIN_WORDS = rf"regexp_extract_all(coalesce({_ASCII_LOWER.format('text')}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_STRIPPED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"


def _ngrams_sql(table: str, key: str, width: str) -> str:
    """Build SQL to unnest ``words`` into ``word``, ``word_no`` and ``run``, the n-gram it starts (null if partial)."""
    return f"""
        SELECT {key}, word, word_no,
               if(count(*) OVER ahead = {width}, string_agg(word, ' ') OVER ahead, NULL) AS run
        FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM {table})
        WINDOW ahead AS (PARTITION BY {key} ORDER BY word_no ROWS BETWEEN CURRENT ROW AND {width} - 1 FOLLOWING)
    """


NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, {_WORDS.format(_ASCII_LOWER.format("text"))} AS words, least(len(words), 5) AS n FROM documents
    ),
    shingles AS MATERIALIZED (SELECT DISTINCT doc_id, run AS shingle FROM ({_ngrams_sql("split", "doc_id", "n")})),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    overlap AS (
        SELECT ours.doc_id, theirs.doc_id AS other_id, count(*) AS shared
        FROM shingles ours JOIN shingles theirs USING (shingle) GROUP BY 1, 2
    ),
    links AS MATERIALIZED (
        SELECT overlap.doc_id, other_id
        FROM overlap JOIN sizes ours USING (doc_id) JOIN sizes theirs ON theirs.doc_id = other_id
        WHERE 100 * shared >= 80 * (ours.n_shingles + theirs.n_shingles - shared)
    ),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY 1, 2
"""

SHARED_LINE_REMOVAL = f"""
    WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
    lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
    keyed AS (SELECT *, {_ASCII_LOWER.format(_STRIPPED_LINE)} AS key FROM lines),
    shared AS (
        SELECT key, max(doc_id) AS keeper FROM keyed
        WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
    ),
    judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL = f"""
    WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
    starts AS (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM ({_ngrams_sql("split", "doc_id", "35")})),
    judged AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 34 PRECEDING) AS removed FROM starts
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

EXACT_DUPLICATE_GROUPS = r"""
    WITH plain AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = min(doc_id) OVER copies AS kept, sha256(t) AS text_sha256
    FROM plain WINDOW copies AS (PARTITION BY t)
"""

BENCHMARK_OVERLAP = f"""
    WITH items AS (
        SELECT row_number() OVER () AS item_no, item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words,
               least(len(words), 13) AS n
        FROM benchmark
    ),
    patterns AS ({_ngrams_sql("items", "item_no, item, n", "n")}),
    split AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
    widths AS (SELECT *, unnest((SELECT list(DISTINCT n) FROM patterns)) AS n FROM split),
    hits AS (
        SELECT doc_id, item, unnest(range(runs.word_no, runs.word_no + n)) AS word_no
        FROM ({_ngrams_sql("widths", "doc_id, n", "n")}) runs JOIN patterns USING (n, run)
    ),
    found AS (
        SELECT doc_id, count(DISTINCT word_no) AS hit, count(DISTINCT item) AS items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS listing
        FROM hits GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
           sha256(coalesce(listing, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM split LEFT JOIN found USING (doc_id)
"""

# Omits ``formatted_chars``, which depends on the template.
CONVERSATION_DIGESTS = """
    WITH plain AS (SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS said FROM conversations),
    joined AS (
        SELECT conv_id, count(*) AS n_turns,
               string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY turn NULLS LAST, speaker, said) AS listing,
               string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY turn NULLS LAST, speaker, said) AS trained
        FROM plain GROUP BY conv_id
    )
    SELECT conv_id, n_turns, sha256(listing) AS turns_sha256, length(trained) AS loss_chars,
           sha256(trained) AS loss_sha256
    FROM joined
"""

# Omits ``labels``, ``score`` and ``terms``, which depend on all the other signatures.
CORE_LICENSE_NOTICES = f"""
    WITH split AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
    notices (run, name) AS (
        VALUES ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'), ('cc by nc', 'cc-by-nc')
    ),
    widths AS (SELECT *, unnest([3, 4]) AS n FROM split),
    found AS (
        SELECT doc_id, count(*) AS places, min(word_no) - 1 AS first_word, max(word_no) - 1 AS last_word,
               string_agg(DISTINCT name, ',' ORDER BY name) AS listing
        FROM ({_ngrams_sql("widths", "doc_id, n", "n")}) JOIN notices USING (run) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
           coalesce(listing, '') AS base_labels
    FROM split LEFT JOIN found USING (doc_id)
"""

# Covers only the integer outputs of whitening, since SQL cannot compute eigenvectors. Assumes equal-length embeddings.
EMBEDDING_DEVIATIONS = """
    WITH usable AS (
        SELECT vec_id, [floor(256 * c::DOUBLE)::BIGINT FOR c IN embedding] AS x FROM embeddings
        WHERE len([c FOR c IN embedding IF isfinite(c)]) = len(embedding)
    ),
    sums AS (
        SELECT place, count(*) AS n, sum(entry) AS total
        FROM (SELECT unnest(x) AS entry, generate_subscripts(x, 1) AS place FROM (SELECT DISTINCT x FROM usable))
        GROUP BY place
    )
    SELECT vec_id, n, sum((n * entry - total) * (n * entry - total))::BIGINT AS deviation
    FROM (SELECT vec_id, unnest(x) AS entry, generate_subscripts(x, 1) AS place FROM usable) JOIN sums USING (place)
    GROUP BY vec_id, n
"""

INFILLING_SAMPLES = r"""
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
               len(lines) AS n, [('0x' || sha256('7:' || doc_id)[8 * k + 1:8 * k + 8])::BIGINT FOR k IN range(4)] AS h
        FROM documents
    ),
    cut AS (
        SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
               if(whole = '' OR regexp_matches(whole, '<[PSM]>'), 'plain', if(h[4] % 100 < 50, 'spm', 'psm')) AS form
        FROM drawn
    ),
    pieces AS (
        SELECT *, concat('<P>', array_to_string(lines[:low], '')) AS head,
               concat('<M>', array_to_string(lines[low + 1:high], '')) AS hole,
               concat('<S>', array_to_string(lines[high + 1:], '')) AS tail
        FROM cut
    )
    SELECT doc_id, n, form, if(form = 'plain', NULL, length(head) - 3) AS prefix_chars,
           if(form = 'plain', NULL, length(hole) - 3) AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN head || tail || hole WHEN 'spm' THEN tail || head || hole ELSE whole END)
               AS output_sha256,
           sha256(whole) AS restored_sha256
    FROM pieces
"""
