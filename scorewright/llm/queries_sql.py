"""DuckDB SQL reference implementations of the text queries, written from their definitions."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

ARCHIVED_PAGES = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes,
           sha256(coalesce(html, '')) as payload_digest
    from pages
), ranked as (
    select *, payload_bytes >= 100 and row_number() over copies > 1 as is_revisit,
           first_value(page_id) over copies as original
    from payloads
    window copies as (partition by payload_digest order by page_id nulls last)
)
select page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') as record_type,
       if(is_revisit, original, null) as refers_to
from ranked
"""

QUALITY_VERDICTS = f"""
with docs as materialized (
    select row_number() over () as doc, doc_id, source, coalesce(text, '') as text,
           regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) as words
    from documents
), lines as (
    select doc, source, md5(text) as content, line, len(words) as n_words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') as normalized
    from (
        select *, regexp_extract_all(line, {_WORD_PATTERN}) as words
        from (select doc, source, text, unnest(string_split(text, chr(10))) as line from docs)
    )
    where len(words) > 0
), hosts as (
    select source, count(distinct text) as n_docs from docs group by source
), frequent as (
    select lines.source, normalized
    from lines join hosts on lines.source is not distinct from hosts.source
    group by lines.source, normalized, n_docs
    having count(distinct content) > greatest(4, least(0.01 * n_docs, 1000))
), line_totals as (
    select doc, count(*) - count(distinct line) as n_dup_lines,
           count(frequent.normalized) as n_removed_lines,
           sum(if(frequent.normalized is null, 0, n_words)) as n_removed_words
    from lines left join frequent
        on lines.source is not distinct from frequent.source
        and lines.normalized = frequent.normalized
    group by doc
), windows as (
    select doc, place,
           word || ' ' || lead(word) over text || ' ' || lead(word, 2) over text as three
    from (select doc, unnest(words) as word, generate_subscripts(words, 1) as place from docs)
    window text as (partition by doc order by place)
), repeats as (
    select doc, count(distinct covered) as n_repeat_words
    from (
        select doc, unnest([place, place + 1, place + 2]) as covered
        from (
            select * from windows where three is not null
            qualify count(*) over (partition by doc, three) > 1
        )
    )
    group by doc
), measures as (
    select doc_id, len(words) as n_words,
           length(coalesce(array_to_string(words, ''), '')) as word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
           coalesce(n_dup_lines, 0) as n_dup_lines, coalesce(n_repeat_words, 0) as n_repeat_words,
           coalesce(n_removed_words, 0)::bigint as n_removed_words,
           coalesce(n_removed_lines, 0)::int as n_removed_lines
    from docs left join line_totals using (doc) left join repeats using (doc)
)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed,
       not base_failed and n_words - n_removed_words >= 50
           and 100 * n_removed_words <= 50 * n_words as kept,
       n_removed_words, n_removed_lines
from measures
"""

NEAR_DUPLICATE_CLASSES = f"""
with recursive texts as (
    select doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}
    ) as words
    from documents
), shingles as materialized (
    select distinct doc_id, shingle
    from (
        select doc_id, place, n_words, string_agg(word, ' ') over five as shingle
        from (
            select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place,
                   len(words) as n_words
            from texts
        )
        window five as (partition by doc_id order by place rows between current row and 4 following)
    )
    where place <= greatest(n_words - 4, 1)
), sizes as (
    select doc_id, count(*) as n_shingles from shingles group by doc_id
), links as materialized (
    select one, other
    from (
        select a.doc_id as one, b.doc_id as other, count(*) as n_shared
        from shingles a join shingles b using (shingle)
        group by all
    )
    join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reached(doc_id, target) as (
    select doc_id, doc_id from documents
    union
    select doc_id, other from reached join links on target = one
)
select doc_id, coalesce(any_value(n_shingles), 0) as n_shingles, min(target) as component_id
from reached left join sizes using (doc_id)
group by doc_id
"""
