-- The counter table that a recalculation would commit.
FROM ${entity_counter_recalculation}
