-- uses: profile_store_merge
SELECT nat, count(*) AS users, count(age) AS age_count, avg(age) AS avg_age FROM profile_store_merge GROUP BY nat
