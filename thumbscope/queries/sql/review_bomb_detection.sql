with votes as (
    select app_id, timestamp_created, voted_up from review_history
    union all
    select app_id, timestamp_created, voted_up from reviews anti join review_history using (app_id)
), days as (
    select app_id, make_timestamp(epoch_us(timestamp_created))::date as day, count(*) as n,
        count_if(voted_up) as up, 100 * up::double / n as rate
    from votes
    where voted_up is not null and epoch_us(timestamp_created) <= epoch_us(timestamp '2025-10-01')
    group by all having n >= 10
), series as (
    select *, row_number() over game as day_no,
        if(day_no > 7, median(rate) over (game rows between 30 preceding and 1 preceding),
            median(rate) over (partition by app_id)) as baseline,
        median(rate) over (game rows between 1 following and 30 following) as later
    from days window game as (partition by app_id order by day)
), low as (
    select *, day_no - row_number() over (partition by app_id order by day) as run
    from series where round(baseline - rate, 6) >= 20
), waves as (
    select app_id, min(day) as first_day, max(day) as last_day, sum(n)::bigint as n_reviews,
        100 * sum(up)::double / n_reviews as wave_rate, arg_min(baseline, day) as baseline_rate,
        least(baseline_rate, 95) as p, min(day_no) as first_no, arg_max_null(later, day) as after
    from low group by app_id, run
)
select * exclude (p, first_no, after),
    (wave_rate - baseline_rate) / sqrt(p * (100 - p) / n_reviews) as z,
    case when first_no <= 7 then 'opening' when after is null then 'ongoing'
        when round(baseline_rate - after, 6) >= 20 then 'shift' else 'bomb' end as kind,
    kind = 'bomb' as is_bomb
from waves where round(z, 6) <= -5
