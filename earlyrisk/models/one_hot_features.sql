-- uses: feature_matrix
SELECT enrolment_instance_id, feature_index, feature, value FROM feature_matrix WHERE value IS DISTINCT FROM 0
