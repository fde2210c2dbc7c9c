"""DuckDB reference implementations of the corpus queries, used to verify results in tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

NEAREST_VECTORS = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(64 * x::double)) as weights
    from embeddings
    where vec_id is not null
      and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
), scores as (
    select q.vec_id as query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] for p in list_zip(q.weights, c.weights)]), 0)::bigint
               as score
    from vectors q join vectors c on q.vec_id != c.vec_id
    where q.vec_id % 20 = 0
)
select query_id,
       row_number() over (partition by query_id order by score desc, vec_id)::int as rank,
       vec_id, score
from scores
qualify rank <= 20
"""

ARCHIVED_PAGES = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes,
           sha256(coalesce(html, '')) as payload_digest,
           min(page_id) over (partition by coalesce(html, '')) as first_id
    from pages
), marked as (
    select *, payload_bytes >= 100 and page_id is distinct from first_id as revisit from payloads
)
select page_id, payload_bytes, payload_digest, if(revisit, 'revisit', 'response') as record_type,
       if(revisit, first_id, null) as refers_to
from marked
"""

BOILERPLATE_REMOVAL = rf"""
with split as (
    select row_number() over () as row_no, doc_id,
           string_split(coalesce(text, ''), chr(10)) as parts
    from documents
), lines as materialized (
    select *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS})
               as line_key
    from (
        select row_no, doc_id, unnest(parts) as line, generate_subscripts(parts, 1) as line_no
        from split
    )
), frequent as (
    select line_key, true as dropped
    from (select distinct line_key, doc_id from lines where line_key != '')
    group by line_key
    having count(*) >= 10
)
select doc_id, count(*) as n_lines, count(dropped) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by line_no) filter (dropped is null), ''))
           as kept_sha256
from lines left join frequent using (line_key)
group by row_no, doc_id
"""

EXACT_DUPLICATES = f"""
select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size,
       row_number() over (copies order by doc_id desc nulls last) = 1 as kept,
       sha256(lowered) as text_sha256
from (select doc_id, translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}) as lowered from documents)
window copies as (partition by lowered)
"""
