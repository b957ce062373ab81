-- Aggregate: the most frequent value, then the least.
list_min([{{'votes': -tally.value::BIGINT,
    'value': tally.key}} FOR tally IN map_entries(histogram({0}))]).value
