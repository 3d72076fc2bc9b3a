-- The counters that are left when the stale ones of both levels have been deleted.
FROM ${customer_counters_pruned}
INTERSECT
FROM ${space_counters_pruned}
