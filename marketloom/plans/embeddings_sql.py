"""Reference DuckDB SQL for the embedding queries, used to compute expected results in tests."""

from marketloom.operators.embeddings.topics import TOPIC_KEYWORDS
from marketloom.plans.behavior_sql import (
    SESSIONS,
    WHITESPACE_CHARS,
    USER_QUERIES,
    user_queries_sql,
)


def _normalized_weighted_sum_sql(key: str, weighted_rows: str) -> str:
    """Return SQL for the L2-normalized sum of ``factor`` times ``weights`` per ``key``."""
    return f"""(
    select {key}, list(coalesce(total / nullif(norm, 0), 0) order by position) as embedding
    from (select {key}, position, sum(factor * entry::double) as total,
                 sqrt(sum(total * total) over (partition by {key})) as norm
          from (select {key}, factor, unnest(weights) as entry,
                       generate_subscripts(weights, 1) as position
                from {weighted_rows})
          group by {key}, position)
    group by {key})"""


def _embedding_or_zeros_sql(table: str) -> str:
    zero_vector_sql = (
        f"select list_transform(any_value(weights), lambda x: 0::double) from {table}"
    )
    return f"coalesce(embedding, ({zero_vector_sql})) as embedding"


QUERY_EMBEDDINGS = f"""
with texts as (select distinct query from ({USER_QUERIES})),
known as (
    select query, 1 as factor, weights
    from (select query, unnest(regexp_extract_all(query, '[^{WHITESPACE_CHARS}]+')) as word from texts)
    join word_vectors using (word))
select query, coalesce(n, 0)::int as known_words, {_embedding_or_zeros_sql("word_vectors")}
from texts left join (select query, count(*) as n from known group by 1) using (query)
left join {_normalized_weighted_sum_sql("query", "known")} using (query)"""

USER_EMBEDDINGS = f"""
select user_id, max(n)::bigint as query_count, list(total / n order by position) as embedding
from (select user_id, position, sum(spellings) as n, sum(spellings * entry) as total
      from ({USER_QUERIES})
      join (select query, unnest(embedding) as entry, generate_subscripts(embedding, 1) as position
            from ({QUERY_EMBEDDINGS})) using (query)
      group by all)
group by 1"""

REFRESHED_USER_EMBEDDINGS = f"""
with earlier as ({user_queries_sql(f"(from {SESSIONS} where searched_at < '2024-12-01')")}),
counts as (select user_id, sum(spellings) as earlier_count from earlier group by 1),
fresh as (
    select user_id, count(*) as n from ({USER_QUERIES}) anti join earlier using (query) group by 1)
select user_id,
       case when earlier_count is null then 'new' when query_count > earlier_count then 'updated'
            else 'unchanged' end as status,
       query_count, coalesce(n, 0) as fresh_queries, embedding
from ({USER_EMBEDDINGS}) left join counts using (user_id) left join fresh using (user_id)"""

_LEXICON = ", ".join(
    f"('{topic}', '{word}')"
    for topic, words in TOPIC_KEYWORDS.items()
    for word in words
)

TOPIC_AFFINITY = f"""
select user_id, topic, sum(spellings)::bigint as score,
       score / sum(score) over (partition by user_id) as weight
from ({USER_QUERIES}) join (values {_LEXICON}) lexicon(topic, keyword) on contains(query, keyword)
group by user_id, topic"""

TOPIC_EMBEDDINGS = f"""
with blend as (
    select user_id, weight as factor, weights
    from ({TOPIC_AFFINITY}) join topic_vectors using (topic))
select user_id, coalesce(n, 0)::int as topic_count, {_embedding_or_zeros_sql("topic_vectors")}
from (select distinct user_id from ({USER_QUERIES}))
left join (select user_id, count(*) as n from blend group by 1) using (user_id)
left join {_normalized_weighted_sum_sql("user_id", "blend")} using (user_id)"""
