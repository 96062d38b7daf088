"""The second pipeline layer: parse, rename, clean and validate monthly customer deliveries."""
