-- uses: profiles_by_either_key
SELECT * EXCLUDE (join_key) FROM profiles_by_either_key WHERE join_key = 'chanle_id'
