SELECT src AS root_object, dst AS object_name FROM lineage_pairs
UNION SELECT object_name, object_name FROM object_dependencies
