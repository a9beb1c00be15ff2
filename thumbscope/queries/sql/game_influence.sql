with measured as (
    select app_id, voted_up as up, 100 * voted_up::int as points, playtime_at_review as played,
        num_games_owned as owned, written_during_early_access as early,
        coalesce(length(review), 0) as characters,
        case when playtime_forever > played then (playtime_forever::hugeint - played)::double
            when playtime_forever <= played then 0 end as minutes
    from reviews
), gaps as (
    select left_out,
        avg(points) filter (played >= 120) - avg(points) filter (played < 120) as refund,
        (median(minutes) filter (up) - median(minutes) filter (not up)) / 60 as after_review,
        median(characters) filter (not up) - median(characters) filter (up) as length,
        avg(points) filter (owned between 1 and 49) - avg(points) filter (owned >= 200) as library,
        avg(points) filter (not early) - avg(points) filter (early) as early_access
    from (select app_id as left_out from reviews union select null)
    left join measured on app_id is distinct from left_out
    group by left_out
), listed as (
    from gaps unpivot include nulls (gap for finding in (columns(* exclude (left_out))))
)
select one.left_out as app_id, finding, pooled.gap as pooled_gap, one.gap as gap_without,
    row_number() over (
        partition by finding
        order by round(abs(one.gap - pooled.gap), 6) desc nulls last, one.left_out
    ) as influence_rank
from listed one join listed pooled using (finding)
where one.left_out is not null and pooled.left_out is null
