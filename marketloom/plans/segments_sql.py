"""DuckDB reference SQL for the segment queries, used to compute expected results in tests."""

from marketloom.plans.behavior_sql import ML_FEATURES, SESSIONS, USER_QUERIES
from marketloom.plans.sales_sql import rounded_quotient_sql

LABELS_CTE = """
labels as (
    select user_id, segment_id, segment_name from segment_labels
    qualify line_no = max(line_no) over (partition by user_id)),
members as (select user_id, segment_id from labels where segment_id != -1)"""

_SEGMENT_CTES = f"""
{LABELS_CTE},
means as (
    select segment_id, count(*) as user_count, avg(search_frequency) as avg_search_frequency,
           avg(avg_session_duration) as avg_session_duration,
           avg(click_through_rate) as avg_click_through_rate,
           round(avg(conversion_rate), 13) as avg_conversion_rate,
           round(avg(engagement_score), 13) as avg_engagement_score,
           list_transform(
               [avg(prefers_electronics), avg(prefers_clothing), avg(prefers_home),
                avg(prefers_sports)], lambda share: if(share > 0.3, share, null)) as likes,
           [sum(price_sensitivity_high), sum(price_sensitivity_medium), sum(price_sensitivity_low)]
               as levels,
           (var_samp(engagement_score) + var_samp(conversion_rate) + var_samp(click_through_rate))
               / 3 as spread
    from ({ML_FEATURES}) join members using (user_id) group by 1),
profiles as (
    select * exclude (likes, levels, spread),
           likes[1] as electronics_preference, likes[2] as clothing_preference,
           likes[3] as home_preference, likes[4] as sports_preference,
           ['electronics', 'clothing', 'home', 'sports']
               [list_position(likes, coalesce(list_max(likes), -1))] as top_category,
           ['high', 'medium', 'low'][list_position(levels, list_max(levels))] as price_sensitivity
    from means),
shares as (
    select segment_id, user_count,
           {rounded_quotient_sql("100 * user_count", "sum(user_count) over ()", 1, even=True)}
               ::decimal(4,1) as percentage,
           if(user_count = 1, 0.5, greatest(0.1, 1 / (1 + 10 * spread))) as confidence_score,
           row_number() over (order by user_count desc, segment_id)::int as rank_no
    from means),
top_queries as (
    select segment_id,
           row_number() over (partition by segment_id order by sum(spellings) desc, query)::int
               as rank_no,
           query, sum(spellings)::bigint as mentions
    from ({USER_QUERIES}) join members using (user_id)
    group by segment_id, query qualify rank_no <= 5),
facts as (
    select segment_id, shares.* exclude (segment_id), avg_engagement_score as e,
           avg_conversion_rate as c, top_category as liked, price_sensitivity as sensitivity,
           coalesce(queries, []) as queries, array_to_string(queries, ' ') as searched
    from profiles join shares using (segment_id)
    left join (select segment_id, list(query order by rank_no) as queries
               from top_queries group by 1) using (segment_id)),
segments as (
    select *,
           case when regexp_matches(searched, 'tech|gaming') or liked = 'electronics'
                    then if(e > 0.5, 'Tech Enthusiasts', 'Tech Browsers')
                when regexp_matches(searched, 'fashion|designer') or liked = 'clothing'
                    then if(c > 0.15, 'Fashion Buyers', 'Fashion Explorers')
                when regexp_matches(searched, 'cheap|discount') or sensitivity = 'high'
                    then 'Budget Hunters'
                when liked = 'home' then 'Home Improvers'
                when liked = 'sports' then 'Active Lifestyle'
                when e > 0.6 and c > 0.12 then 'Premium Shoppers'
                else if(e < 0.3, 'Casual Browsers', 'General Shoppers') end as segment_name,
           list_filter(
               [case when e > 0.6 then 'highly_engaged' when e < 0.3 then 'limited_engagement' end,
                case when c > 0.15 then 'high_conversion' when c < 0.05 then 'low_conversion' end,
                'prefers_' || liked,
                case sensitivity when 'high' then 'favor_promotions'
                                 when 'low' then 'premium_potential' end,
                if(regexp_matches(searched, 'luxury|premium'), 'wants_high_end', null),
                if(regexp_matches(searched, 'sale|discount'), 'hunts_deals', null)],
               lambda finding: finding is not null)[:3] as insights
    from facts),
advice as (
    (select 1 as step, 'focus_marketing' as recommendation, segment_id, segment_name,
            percentage::double as figure from segments where rank_no = 1)
    union all (select 2, 'develop_premium', segment_id, segment_name, c from segments
               where c > 0.15 order by c desc, rank_no limit 1)
    union all (select 3, 're_engage', segment_id, segment_name, e from segments
               where e < 0.3 order by e, rank_no limit 1)
    union all (select 4, 'run_promotions', null, null, count(*) from segments
               where sensitivity = 'high' having count(*) > 0))"""


def _round_to_three_decimals_sql(value: str) -> str:
    return f"(round_even(round({value} * 1000, 8), 0) / 1000)"


SEGMENT_PROFILES = f"with {_SEGMENT_CTES} from profiles"
SEGMENT_SHARES = f"with {_SEGMENT_CTES} from shares"
SEGMENT_TOP_QUERIES = f"with {_SEGMENT_CTES} from top_queries"
SEGMENT_NAMES = f"with {_SEGMENT_CTES} select segment_id, segment_name from segments"

SEGMENT_ASSIGNMENTS = f"""
with {_SEGMENT_CTES}
select user_id, segment_id, coalesce(segments.segment_name, 'Unknown') as segment_name
from labels left join segments using (segment_id)"""

SEGMENT_INSIGHTS = f"""
with {_SEGMENT_CTES}
select segment_id, generate_subscripts(insights, 1)::int as rank_no, unnest(insights) as insight
from segments"""

SEGMENT_COMPARISON = f"""
with {_SEGMENT_CTES}
select first(segment_name order by e desc, segment_id) as most_engaged_segment,
       first(segment_name order by c desc, segment_id) as highest_converting_segment,
       first(segment_name order by user_count desc, segment_id) as largest_segment,
       first(segment_name order by confidence_score desc, segment_id) as most_confident_segment,
       {_round_to_three_decimals_sql("min(e)")} as engagement_min, {_round_to_three_decimals_sql("max(e)")} as engagement_max,
       {_round_to_three_decimals_sql("stddev_pop(e)")} as engagement_std,
       {_round_to_three_decimals_sql("min(c)")} as conversion_min, {_round_to_three_decimals_sql("max(c)")} as conversion_max,
       {_round_to_three_decimals_sql("stddev_pop(c)")} as conversion_std
from segments having count(*) >= 2"""

SEGMENT_RECOMMENDATIONS = f"""
with {_SEGMENT_CTES}
select recommendation, row_number() over (order by step)::int as rank_no, segment_id,
       segment_name, figure
from advice"""

REPORT_OUTLINE = f"""
with {_SEGMENT_CTES}
select sum(user_count)::bigint as total_users_segmented,
       nullif(count(*), 0) as number_of_segments,
       first(segment_name order by rank_no) as largest_segment,
       first(segment_name order by confidence desc, rank_no) as most_confident_segment,
       list({{segment_id: segment_id, segment_name: segment_name, user_count: user_count,
              percentage: percentage, confidence_score: confidence, top_search_queries: queries,
              insights: insights}} order by rank_no) as segments,
       (select list(recommendation order by step) from advice) as recommendations,
       if(count(*) = 0, 'no_segments', null) as error
from (select *, {_round_to_three_decimals_sql("confidence_score")}::decimal(4,3) as confidence from segments)"""

USER_DOCUMENTS = f"""
with {_SEGMENT_CTES}
select labels.*, confidence_score, timestamp '2025-01-01' as created_at,
       if(e is null, null, {{avg_engagement: e, avg_conversion: c,
                             preferred_category: coalesce(liked, 'general'),
                             price_sensitivity: sensitivity}}) as segment_features
from labels left join facts using (segment_id)"""

USERS_IN_SEGMENT = f"""
select segment_name, row_number() over (partition by segment_name order by user_id)::int as rank_no,
       user_id, segment_id, confidence_score
from ({USER_DOCUMENTS}) qualify rank_no <= 10"""

SEGMENT_COUNTS = f"""
with {LABELS_CTE}
select segment_name, count(*) as user_count, (select count(*) from labels) as total_users,
       row_number() over (order by count(*) desc, segment_name)::int as rank_no
from labels group by 1"""

SEGMENT_WEEKLY_REVENUE = f"""
with {LABELS_CTE}
select segment_id, date_trunc('week', searched_at)::date as week_start, count(*) as sessions,
       count(distinct user_id) as active_users, count(*) filter (conversion_event) as conversions,
       coalesce(sum(purchase_amount) filter (conversion_event), 0) as revenue
from {SESSIONS} join members using (user_id) group by all"""
