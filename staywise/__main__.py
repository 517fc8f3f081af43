from staywise.cli import main

main()
