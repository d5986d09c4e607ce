with cells as (
    select 'collection_coverage' as report, 'all' as row_key,
           map {'n_snapshots': n_snapshots::double, 'n_expected': n_expected} as figures
    from {{collection_coverage}}
    union all
    select 'oversampling', 'all', map {'n_readings': n_readings, 'n_states': n_states, 'factor': factor}
    from {{oversampling}}
    union all
    select 'top_stockout_stations', priority::varchar,
           map {'n_hours': n_hours, 'stockout_pct': stockout_pct, 'empty_pct': empty_pct, 'full_pct': full_pct}
    from {{top_stockout_stations}}
    union all
    select 'episode_durations', stockout_type,
           map {'n_episodes': n_episodes, 'mean_min': mean_min, 'median_min': median_min, 'max_min': max_min}
    from {{episode_durations}}
    union all
    select 'hourly_profile', hour_of_day::varchar,
           map {'n_hours': n_hours, 'empty_pct': empty_pct, 'full_pct': full_pct}
    from {{hourly_profile}}
)
select report, row_key, unnest(map_keys(figures)) as measure, unnest(map_values(figures)) as amount from cells
