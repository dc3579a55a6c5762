-- The months whose revenue fell by more than 30%.
FROM $revenue_change
WHERE revenue * 10 < prev_revenue * 7
