-- The totals table that a recalculation would commit.
FROM ${customer_storage_recalculation}
