"""Column names shared by the survey tables."""

# Measurement columns of a ping, in table order.
MEASURES = ["depth", "backscatter", "nasc0", "wave_depth", "fish_depth0",
            "bottom_hardness", "temperature", "salinity", "temp_water"]

# Columns of the typed pings table, in table order.
PING_COLUMNS = ["ping_id", "platform", "source_file", "ts", "loaded_at"] + MEASURES

# Stored value that marks a missing depth reading in some logger exports.
DEPTH_SENTINEL = -9999.0
