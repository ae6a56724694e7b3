"""Generic DataFrame transformations, parameterised by column name and free of device-specific domain logic."""
