with recursive levels as (
    select station_id, time_bucket(interval 5 minute, snapshot_ts) as slot,
           arg_max(if(bikes <= 0 or docks <= 0, 0, 1 + 4 * bikes::bigint // (bikes::bigint + docks)), snapshot_ts)::int
               as level
    from {{in_scope_readings}}
    group by all
), moves as (
    select a.station_id, a.level as fill_level, b.level as next_level, count(*) as n,
           sum(count(*)) over (partition by a.station_id, a.level) as n_moves
    from levels a join levels b on b.station_id = a.station_id and b.slot = a.slot + interval 5 minute
    where a.level > 0
    group by a.station_id, a.level, b.level
), chance (steps, station_id, fill_level, n_moves, risk) as (
    select distinct 0, station_id, fill_level, n_moves, 0::double from moves
    union all
    select c.steps + 1, m.station_id, m.fill_level, m.n_moves,
           sum(m.n / m.n_moves * if(m.next_level = 0, 1, ifnull(onward.risk, 0)))
    from chance c
    join moves m on m.station_id = c.station_id and m.fill_level = c.fill_level
    left join chance onward on onward.station_id = m.station_id and onward.fill_level = m.next_level
    where c.steps < 24
    group by all
)
select station_id, fill_level, n_moves::bigint as n_moves, risk from chance where steps = 24
