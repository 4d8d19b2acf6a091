-- uses: new_facts
SELECT count(*) AS matched_plays FROM new_facts
