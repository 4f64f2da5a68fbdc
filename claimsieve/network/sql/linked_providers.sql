-- uses: shared_member_links
SELECT provider_a AS provider_id, provider_b AS other_id FROM shared_member_links
UNION ALL
SELECT provider_b, provider_a FROM shared_member_links
