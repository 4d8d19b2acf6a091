-- uses: new_facts
SELECT * FROM new_facts
