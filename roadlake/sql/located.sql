SELECT typed.* FROM $source WHERE complete AND has_position
