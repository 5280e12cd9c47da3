-- Each host's latest entry in the inventory.
SELECT * FROM host_placements
QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY valid_from DESC, placement_id DESC) = 1
