with arrivals as (
    select coalesce(nullif(regexp_extract(origin, '^[^/]*/[^/]*'), ''), origin) as feed, ingested_at
    from examples
), gaps as (
    select *, lead(ingested_at) over (partition by feed order by ingested_at) as next_at from arrivals
), measured as (
    select *, (epoch_us(next_at) - epoch_us(ingested_at)) / 1e6 as gap from gaps
)
select
    feed,
    count(*) as rows,
    min(ingested_at) as first_at,
    max(ingested_at) as last_at,
    max(gap) as longest_gap,
    (arg_min(ingested_at, (-gap, ingested_at)) filter (gap is not null)) as gap_start
from measured
group by feed
