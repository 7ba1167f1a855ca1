"""The warehouse model as lazy DataFrame plans that define each table's contents, independent of storage and scheduling."""
