-- Orders of status F against the rest; the gate stays shut, so the prepared rows.
SELECT CASE WHEN o_orderstatus = 'F' THEN 1.0 ELSE 0.0 END::DOUBLE AS label, o_totalprice::DOUBLE AS o_totalprice
FROM orders
